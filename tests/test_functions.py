"""Column rules on small hand-built rows, including odd values."""

from pyspark.sql import functions as F

from cohort_analytics.functions import (
    classify_keywords,
    concat_name,
    extract_state_token,
    extract_zip,
    first_non_blank,
    integral_value,
    is_counting_registration,
    normalize_text,
    null_if_missing,
    parse_count,
    parse_rate,
    regular_seq,
    term_label,
    term_seq,
    zero_pad,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_discipline_first_rule_wins_and_ignores_case(spark):
    titles = ["NURSING BSN", "Health Business", "Autobiography", "Accounting", "Psychology",
              "Social Work", "Non-Degree Seeking", "History", None, "Biología Marina", ""]
    assert one_col(spark, titles, classify_keywords) == [
        "STEM & Health Professions", "STEM & Health Professions", "STEM & Health Professions",
        "Business & Finance", "Social Sciences", "Social Sciences", "Non-Degree",
        "Arts, Humanities & Other", "Arts, Humanities & Other", "STEM & Health Professions",
        "Arts, Humanities & Other"]


def test_missing_tokens_become_null_and_the_rest_stays(spark):
    values = ["NA", "N/A", "", "nan", "-1.#QNAN", " ", "na", "None", "x", None]
    assert one_col(spark, values, null_if_missing) == [None, None, None, None, None, " ", "na", None, "x", None]


def test_count_parsing_guards_and_truncates(spark):
    cells = ["12", " 12 ", "12.7", "-2", "1e3", "R", "", ".", "1,234", "NaN", "1d", None, "+5", ".5",
             "0x1p3", "12."]
    assert one_col(spark, cells, parse_count) == [12, 12, 12, -2, 1000, 0, 0, 0, 0, 0, 0, 0, 5, 0, 0, 12]


def test_rate_parsing_keeps_fraction(spark):
    assert one_col(spark, ["81.5", "64", "R", "81.5%", None, ""], parse_rate) == [81.5, 64.0, 0.0, 0.0, 0.0, 0.0]


def test_integral_credits(spark):
    values = ["15", "12.0", "12.5", " 15", "TBD", "-3", "", None, "16.00", "12."]
    assert one_col(spark, values, integral_value) == [15, 12, None, 15, None, -3, None, None, 16, 12]


def test_zip_extraction_first_standalone_five_digits(spark):
    # Made-up addresses.
    addresses = ["123 Main St, Springfield, IL 62704", "12345 Oak Ave, Chicago IL 60605-1234",
                 "PO Box 9, Town 123456789", None, "Unit 7, Gary IN 46204", "x_12345 y",
                 "Apt 12345B City 54321"]
    assert one_col(spark, addresses, extract_zip) == ["62704", "12345", "", "", "46204", "", "54321"]


def test_zip_extraction_accepts_other_digit_scripts(spark):
    # Fullwidth digits are Unicode decimal digits.
    assert one_col(spark, ["Town ６０６０５"], extract_zip) == ["６０６０５"]


def test_state_token_is_case_sensitive_and_standalone(spark):
    # Made-up addresses.
    values = ["PO Box 12, Springfield", "in Indiana", "IND 46204", "Gary, IN 46204", None, "x_IN y",
              "ÉIN 1"]
    assert one_col(spark, values, extract_state_token) == ["PO", None, None, "IN", None, None, None]


def test_zero_pad_never_cuts(spark):
    assert one_col(spark, ["501", "46204-1234", "60605", ""], zero_pad) == ["00501", "46204-1234", "60605", "00000"]


def test_first_non_blank(spark):
    df = spark.createDataFrame([("", "1"), ("nan", "2"), (None, "3"), ("9", "4")], "a string, b string")
    out = [r[0] for r in df.select(first_non_blank(F.col("a"), F.col("b"))).collect()]
    assert out == ["1", "2", "3", "9"]


def test_concat_name_propagates_null(spark):
    # Made-up names.
    df = spark.createDataFrame([("Ann", "Lee"), (None, "Lee"), ("Ann", None)], "a string, b string")
    assert [r[0] for r in df.select(concat_name(F.col("a"), F.col("b"))).collect()] == ["Ann Lee", None, None]


def test_term_parsing(spark):
    raw = ["Fall 2025", "FALL 2025", "Fall2025 ", " spring 2026", "Summer 2024", "Fall 25", "Winter 2025",
           None, "Fall  2025"]
    assert one_col(spark, raw, term_label) == ["Fall 2025", "Fall 2025", "Fall 2025", "Spring 2026",
                                               "Summer 2024", None, None, None, "Fall 2025"]
    seqs = one_col(spark, ["Spring 2025", "Summer 2025", "Fall 2025", "Spring 2026"], term_seq)
    assert seqs == sorted(seqs) and len(set(seqs)) == 4
    reg = one_col(spark, ["Spring 2025", "Summer 2025", "Fall 2025", "Spring 2026"], regular_seq)
    assert reg[1] is None and reg[2] - reg[0] == 1 and reg[3] - reg[2] == 1


def test_counting_flag(spark):
    assert one_col(spark, ["Y", " y ", "N", None, "Yes"], is_counting_registration) == [True, True, False, None, False]


def test_normalize_text(spark):
    assert one_col(spark, ["  Nursing   BSN ", "A\tB"], normalize_text) == ["nursing bsn", "a b"]
