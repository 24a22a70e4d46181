"""Hand-worked cases for the address audit and the attrition list."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohort_analytics.functions import extract_state_token
from cohort_analytics.operators.sample import stratified_sample
from cohort_analytics.plans import addresses, attrition, history, programs, surveys

ADDRESS = "Student_ID string, Full_Address string, ZIP_Code string, Recorded_State string"


def test_address_audit_cases(spark):
    # Made-up addresses and a three-ZIP lookup.
    weights = spark.createDataFrame([("44999", "OH", 1), ("97888", "OR", 1),
                                     ("00501", "NY", 1)], "zip string, state string, weight long")
    rows = [
        ("2001", "9 Elm St 97888-1234", None, "OR"),
        ("2002", "12345 Long Rd 44999", None, "OH"),
        ("2003", "9 Elm St 97888", "44999", "OH"),
        ("2004", "9 Elm St 44999", "44999-1234", "OH"),
        ("2005", "9 Elm St 449991234", None, None),
        ("2006", "9 Elm St", "501", None),
        ("2007", None, None, None),
        ("2008", "9 Elm St 97888", "", None),
    ]
    audit = addresses.audit_addresses(spark.createDataFrame(rows, ADDRESS), weights)
    got = {r.Student_ID: (r.Recorded_State, r.ZIP_From_Address, r.ZIP_Effective, r.State_From_ZIP)
           for r in audit.collect()}
    assert got == {
        "2001": ("OR", "97888", "97888", "OR"),
        "2002": ("OH", "12345", "12345", "NA"),
        "2003": ("OH", "97888", "44999", "OH"),
        "2004": ("OH", "44999", "44999-1234", "NA"),
        "2005": (None, "", "", "NA"),
        "2006": (None, "", "501", "NY"),
        "2007": (None, "", "", "NA"),
        "2008": (None, "97888", "97888", "OR"),
    }


def test_state_token_is_the_first_standalone_pair_of_capitals(spark):
    # Made-up addresses.
    cases = {"Tarn End WV": "WV", "PO Box 9, Lowick ME": "PO", "xNY, (TX)": "TX", "Ohio, usa": None, "": None, "NA": "NA", None: None}
    rows = spark.createDataFrame([(a,) for a in cases], "a string").select("a", extract_state_token(F.col("a")).alias("t"))
    assert {r.a: r.t for r in rows.collect()} == cases


def test_agreement_reads_the_state_from_the_stored_address(spark):
    # Made-up addresses; 'NA' means missing to the audit, yet it is a pair of capitals.
    weights = spark.createDataFrame([("44999", "OH", 1)], "zip string, state string, weight long")
    rows = [("1", "NA", "44999", None), ("2", "NA", None, None), ("3", "Elm St OH", "44999", None), ("4", None, "44999", None),
            ("5", "elm st", None, None)]
    got = {r.Student_ID: (r.Full_Address, r.Regex_State, r.agreement)
           for r in addresses.classify_agreement(spark.createDataFrame(rows, ADDRESS), weights).collect()}
    assert got == {"1": (None, "NA", "conflict"), "2": (None, "NA", "regex_only"), "3": ("Elm St OH", "OH", "agree"),
                   "4": (None, None, "zip_only"), "5": ("elm st", None, "neither")}


def test_majority_state_ties_go_to_the_first_state(spark):
    # Made-up weights.
    weights = spark.createDataFrame(
        [("10001", "NY", 5), ("10001", "NJ", 5), ("20002", "VA", 3), ("20002", "DC", 2), ("20002", "DC", 2)],
        "zip string, state string, weight long")
    got = {r.zip: (r.state, r.weight, round(r.share, 4), r.states)
           for r in addresses.majority_lookup(weights).collect()}
    assert got == {"10001": ("NJ", 5, 0.5, 2), "20002": ("DC", 4, 0.5714, 2)}


def test_attrition_cases(spark):
    # Made-up students a-i and their registrations.
    when = dt.datetime(2025, 8, 1)
    students = spark.createDataFrame(
        [(s, s.upper(), "Doe", "Fall 2024" if s == "h" else "Fall 2025", "OR", "N") for s in "abcdefghi"],
        "student_id string, first_name string, last_name string, entry_term string, "
        "state_residence string, athlete_flag string")
    regs = [("a", "Fall 2025", "Y"), ("a", "Spring 2026", "Y"), ("b", "Fall 2025", "Y"),
            ("c", "Fall 2025", "Y"), ("c", "Spring 2026", "N"), ("d", "Fall 2025", "Y"),
            ("d", "Spring 2026", None), ("e", "Fall 2025", "Y"), ("e", "Spring 2026", "N"),
            ("e", "Spring 2026", "Y"), ("f", "Fall 2025", "Y"), ("f", "Fall 2025", "Y"),
            ("g", "Fall 2025", "N"), ("h", "Fall 2025", "Y"), ("i", "Fall 2025", "Y")]
    enrollments = spark.createDataFrame(
        [(f"e{i}", s, term, "12", flag, when) for i, (s, term, flag) in enumerate(regs)],
        "enrollment_id string, student_id string, term string, credits_enrolled string, "
        "registered_flag string, recorded_at timestamp_ntz")
    degrees = spark.createDataFrame([("d1", "i", "Spring 2026", "BA")],
                                    "degree_id string, student_id string, grad_term string, degree_awarded string")
    lost = sorted(r.student_id for r in attrition.attrition_list(students, enrollments).collect())
    assert lost == ["b", "c", "d", "f", "f", "i"]
    kept = sorted(r.student_id for r in attrition.exclude_graduates(
        attrition.attrition_list(students, enrollments), degrees).collect())
    assert kept == ["b", "c", "d", "f", "f"]


def test_reported_state_is_compared_where_the_zip_is_known(spark, scratch_dir):
    spark.createDataFrame([("u1", "OH", "44999"), ("u2", None, "44999"), ("u3", "OR", "44999"), ("u4", "OR", "1")],
                          "UNITID string, STABBR string, ZIP string").write.parquet(f"{scratch_dir}/hd_survey.parquet")
    spark.createDataFrame([("44999", "OH", 1)], "zip string, state string, weight long").write.parquet(
        f"{scratch_dir}/zip_state_weights.parquet")
    got = {r.UNITID: r.matches for r in addresses.institution_zip_state_check(spark, scratch_dir).collect()}
    assert got == {"u1": True, "u2": False, "u3": False, "u4": None}


def test_line_through_equal_x_is_null(spark):
    points = spark.createDataFrame([(0.81, 0.5), (0.81, 0.6), (0.81, 0.9)], "x double, y double")
    row = surveys.fit_line(points, F.col("x"), F.col("y")).first()
    assert tuple(row) == (3, None, None, None)
    row = surveys.fit_line(spark.createDataFrame([(0.0, 1.0), (1.0, 3.0), (2.0, 5.0)], "x double, y double"),
                           F.col("x"), F.col("y")).first()
    assert [round(v, 9) for v in row] == [3, 2, 1, 1]


def test_equal_rows_are_sampled_one_by_one(spark):
    # Half of the stratum is one row repeated: about half of each sample.
    rows = spark.createDataFrame([("s", 0)] * 50 + [("s", i) for i in range(1, 51)], "stratum string, v int")
    taken = [stratified_sample(rows, "stratum", 25, seed).filter("v = 0").count() for seed in range(8)]
    assert 8 < sum(taken) / len(taken) < 17 and min(taken) > 0


def test_the_latest_declaration_up_to_a_fall_gives_its_programs(spark):
    # Made-up declarations: repeated, two in one term, later ones, and without a student, title or term.
    rows = [("a", "Biology", "Fall 2023"), ("a", "Biology", "Fall 2023"), ("a", "History", "Spring 2024"), ("a", "Art", " spring2024"),
            ("a", "Law", "Spring 2025"), ("b", "Law", "Spring 2025"), ("c", "Law", "Fall 2023"), ("c", None, "Summer 2024"),
            (None, "Law", "Fall 2023"), ("d", "Law", None), ("d", "Law", "soon")]
    declarations = spark.createDataFrame(rows, "student_id string, program_title string, declared_term string")
    registrants = spark.createDataFrame([(s, f, False) for s in "abcde" for f in (2023, 2024)], "student_id string, fall int, lost boolean")
    got = sorted(((r.student_id, r.fall, (r.program or "-").lower()) for r in programs.with_programs(registrants, declarations).collect()))
    assert got == [("a", 2023, "biology"), ("a", 2024, "art"), ("a", 2024, "history"), ("b", 2023, "-"), ("b", 2024, "-"),
                   ("c", 2023, "law"), ("c", 2024, "-"), ("d", 2023, "-"), ("d", 2024, "-"), ("e", 2023, "-"), ("e", 2024, "-")]


def test_each_report_date_sees_the_versions_known_then(spark):
    # Made-up registrations: corrected, sent twice, tied, and without an id, student, flag or time.
    day = lambda month, number, year=2025: dt.datetime(year, month, number)
    rows = [("e1", "a", "Fall 2024", "Y", day(9, 1, 2024)), ("e1", "a", "Fall 2024", "Y", day(9, 1, 2024)),
            ("e2", "a", "Spring 2025", "Y", day(2, 10)), ("e2", "a", "Spring 2025", "N", day(4, 1)),
            ("e3", "b", "Fall 2024", "Y", day(9, 1, 2024)), ("e3", "c", "Fall 2024", "Y", day(9, 1, 2024)),
            ("e3", None, None, None, day(6, 30)), (None, "d", "Fall 2024", "Y", day(9, 1, 2024)),
            ("e4", None, "Fall 2024", "Y", day(9, 1, 2024)), ("e5", "d", "Fall 2024", None, day(9, 1, 2024)),
            ("e6", "d", "Fall 2024", "Y", None)]
    enrollments = spark.createDataFrame(rows, "enrollment_id string, student_id string, term string, registered_flag string, recorded_at timestamp_ntz")
    students = spark.createDataFrame([(x, "Fall 2024") for x in ("a", "a", "b", "c", "d", None)], "student_id string, entry_term string")
    got = {r.report_date: (r.registered, r.lost, r.still_lost) for r in history.losses_by_report(students, enrollments).collect()}
    # A correction of 1 April counts from 1 May on.
    early, back, gone, after = (3, 3, 1), (3, 2, 0), (3, 3, 1), (1, 1, 1)
    assert got == dict(zip([dt.date(2025, m, 1) for m in range(1, 13)] + [dt.date(2026, 1, 1)],
                           [early] * 2 + [back] * 2 + [gone] * 2 + [after] * 7))


def test_versions_hold_from_the_midnight_after_they_are_recorded(spark):
    # Made-up registrations at the edges of the thirteen report dates, each ended at a time or never.
    edges = [dt.datetime(2024, 12, 31, 23, 59, 59, 999999), dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 31, 12), dt.datetime(2025, 12, 1),
             dt.datetime(2025, 12, 1, 0, 0, 1), dt.datetime(2026, 1, 1), dt.datetime(2026, 5, 5), dt.datetime(2020, 2, 29), dt.datetime(2031, 1, 1)]
    pairs = [(a, b) for a in edges for b in [None, *edges] if b is None or a < b]
    rows = [(f"e{i}", f"s{i}", "Fall 2024", "Y", a) for i, (a, _) in enumerate(pairs)]
    rows += [(f"e{i}", None, None, None, b) for i, (_, b) in enumerate(pairs) if b]
    enrollments = spark.createDataFrame(rows, "enrollment_id string, student_id string, term string, registered_flag string, recorded_at timestamp_ntz")
    midnights = [dt.datetime(2025 + k // 12, k % 12 + 1, 1) for k in range(13)]
    expected = {f"s{i}": sum(1 << k for k, m in enumerate(midnights) if a < m and (b is None or b >= m)) + (b is None) * (1 << 13)
                for i, (a, b) in enumerate(pairs)}
    assert {r.student_id: r.in_fall for r in history.known_on_reports(enrollments).collect()} == expected


def test_surveys_with_columns_absent(spark):
    # Made-up survey rows.
    awards = {"UNITID": "1", "OMCHRT": "10", "OMCERT4": "1", "OMASSC4": "2", "OMBACH4": "3", "OMNOAWD": "R"}
    frame = lambda row: spark.createDataFrame([tuple(row.values())], ", ".join(f"{c} string" for c in row))
    # Measures that a survey year lacks are left out, with the totals made of them.
    got = surveys.normalize_survey(frame(awards), surveys.OUTCOMES).first().asDict()
    assert got == {"UNITID": "1", "Cohort_Type": "10", "Award_4Year_Cert": 1, "Award_4Year_Assoc": 2, "Award_4Year_Bach": 3,
                   "No_Award_8Year": 0, "Award_4Year": 6}
    # A total of some of its columns would be wrong without notice.
    with pytest.raises(KeyError, match="Award_4Year needs OMASSC4"):
        surveys.normalize_survey(frame({k: v for k, v in awards.items() if k != "OMASSC4"}), surveys.OUTCOMES)
    # Without DEGGRANT the sector tells which institutions grant degrees.
    rows = [(str(i), "I", "OR", s) for i, s in enumerate(["1", "6", "7", "0", "06", None])]
    directory = spark.createDataFrame(rows, "UNITID string, INSTNM string, STABBR string, SECTOR string")
    assert [r.UNITID for r in surveys.normalize_survey(directory, surveys.DIRECTORY).collect()] == ["0", "1"]
