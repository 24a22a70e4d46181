"""Stored tables, validated loads and CSV files built by the tests."""

import os

import pytest
from pyspark.sql import functions as F

from cohort_analytics.plans import clean_load, pipeline, records, surveys
from cohort_analytics.sources import (
    read_csv_inferred,
    read_csv_mixed_encoding,
    read_csv_text,
    read_latest,
    write_csv,
    write_version,
)
from cohort_analytics.sources.csv import WRITE_OPTIONS
from cohort_analytics.sources.versioned import read_table_set, version_path

STUDENTS = "student_id string, first_name string, last_name string, entry_term string, " \
           "state_residence string, athlete_flag string"
ENROLLMENTS = "enrollment_id string, student_id string, term string, credits_enrolled string, " \
              "registered_flag string, recorded_at timestamp_ntz"
DEGREES = "degree_id string, student_id string, grad_term string, degree_awarded string"


def clean_tables(spark):
    """Made-up students, enrollments and degrees that pass every check."""
    import datetime as dt
    ts = dt.datetime(2025, 8, 1)
    return {
        "students": spark.createDataFrame([("1", "Ann", "Lee", "Fall 2025", "IL", "Y"),
                                           ("2", "Bo", "Ng", "Fall 2025", None, None)], STUDENTS),
        "enrollments": spark.createDataFrame([("e1", "1", "Fall 2025", " 15", "Y", ts),
                                              ("e2", "2", "Fall 2025", "12.0", None, ts)], ENROLLMENTS),
        "degrees": spark.createDataFrame([("d1", "1", "Spring 2029", "BA")], DEGREES),
    }


def test_validated_load_writes_all_tables_when_clean(spark, scratch_dir):
    report = records.load_validated(clean_tables(spark), scratch_dir)
    assert len(report) == 11 and all(n == 0 for _, _, n in report)
    loaded = records.loaded_records(spark, scratch_dir)
    assert sorted(loaded) == ["degrees", "enrollments", "students"]
    assert sorted(r.credits_enrolled for r in loaded["enrollments"].collect()) == [12, 15]


def test_validated_load_refuses_bad_tables_and_keeps_the_previous_load(spark, scratch_dir):
    records.load_validated(clean_tables(spark), scratch_dir)
    bad = clean_tables(spark)
    bad["enrollments"] = bad["enrollments"].unionByName(bad["enrollments"].withColumn(
        "credits_enrolled", F.lit("TBD")).withColumn("registered_flag", F.lit("y")))
    with pytest.raises(records.ValidationFailed) as failed:
        records.load_validated(bad, scratch_dir)
    counts = {(t, r): n for t, r, n in failed.value.report}
    assert counts[("enrollments", "primary_key")] == 2
    assert counts[("enrollments", "integer_type")] == 2
    assert counts[("enrollments", "domain")] == 2
    assert records.loaded_records(spark, scratch_dir)["enrollments"].count() == 2


def test_missing_tokens_count_as_null_in_validation(spark):
    t = clean_tables(spark)
    t["students"] = t["students"].unionByName(spark.createDataFrame(
        [("NA", "", "Lee", "N/A", None, "N/A")], STUDENTS))
    counts = {(r.table_name, r.rule): r.violations for r in records.violation_counts(t).collect()}
    assert counts[("students", "not_null")] == 1
    assert counts[("students", "primary_key")] == 0
    assert counts[("students", "domain")] == 0


def test_reader_ignores_an_unfinished_version(spark, scratch_dir):
    df = spark.createDataFrame([(1,)], "x int")
    write_version(df, scratch_dir)
    # A half-written later version has part files but no commit marker.
    partial = version_path(scratch_dir, 1)
    os.makedirs(partial)
    spark.createDataFrame([(2,)], "x int").toPandas().to_parquet(os.path.join(partial, "part-0.parquet"))
    assert [r.x for r in read_latest(spark, scratch_dir).collect()] == [1]


def test_full_refresh_replaces_rows_and_is_repeatable(spark, data_root, scratch_dir):
    d = os.path.join(data_root, "sf0.001")
    first = records.table_full_refresh(spark, d, root=scratch_dir).count()
    second = records.table_full_refresh(spark, d, root=scratch_dir).count()
    assert first == second == spark.read.parquet(f"{d}/students.parquet").count()


def test_current_state_is_idempotent(spark, data_root, scratch_dir):
    d = os.path.join(data_root, "sf0.001")
    once = records.enrollments_current(spark, d, root=scratch_dir).collect()
    twice = records.enrollments_current(spark, d, root=scratch_dir).collect()
    assert sorted(map(repr, once)) == sorted(map(repr, twice))
    assert len(once) == len({r.enrollment_id for r in once})


def test_csv_round_trip_keeps_awkward_text(spark, scratch_dir):
    # Made-up text with quotes, commas, blanks and line breaks.
    rows = [("007", 'He said "hi", then left', "  padded  ", "line1\nline2", None),
            ("008", "", "a,b", "ümlaut – dash", "NA")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    back = read_csv_text(spark, write_csv(df, scratch_dir), columns=df.columns, multi_line=True).collect()
    got = sorted(tuple(r) for r in back)
    assert got == [("007", 'He said "hi", then left', "  padded  ", "line1\nline2", None),
                   ("008", None, "a,b", "ümlaut – dash", None)]


def test_many_tasks_read_one_large_file(spark, scratch_dir):
    rows = spark.range(20_000).selectExpr("cast(id as string) a", "sha2(cast(id as string), 256) b")
    path = write_csv(rows, scratch_dir, single_file=True)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        for back in (read_csv_text(spark, path), read_csv_mixed_encoding(spark, path)):
            assert back.rdd.getNumPartitions() > 4
            assert back.count() == 20_000 and back.exceptAll(rows).isEmpty()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_inferred_types(spark, scratch_dir):
    path = os.path.join(scratch_dir, "in.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("id,n,x,t\n007,1,1.5,a\n008,N/A,2,\n009,3,,b\n")
    df = read_csv_inferred(spark, path)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "bigint", "double", "string"]
    assert sorted(tuple(r) for r in df.collect()) == [(7, 1, 1.5, "a"), (8, None, 2.0, None), (9, 3, None, "b")]


def test_encoding_is_decided_per_file(spark, scratch_dir):
    # Made-up institution names: one cp1252 file, one UTF-8 file with text
    # that looks mis-decoded but must stay as written.
    with open(os.path.join(scratch_dir, "a.csv"), "wb") as fh:
        fh.write("UNITID,INSTNM\n1,Café’s College\n2,Plain\n".encode("cp1252"))
    with open(os.path.join(scratch_dir, "b.csv"), "wb") as fh:
        fh.write("UNITID,INSTNM\n3,SÃ³ Institute – East\n4,NA\n".encode("utf-8"))
    got = sorted(tuple(r) for r in read_csv_mixed_encoding(spark, scratch_dir).collect())
    assert got == [("1", "Café’s College"), ("2", "Plain"), ("3", "SÃ³ Institute – East"), ("4", None)]


def test_byte_order_mark_is_not_part_of_the_header(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "bom.csv"), "wb") as fh:
        fh.write(b"\xef\xbb\xbfUNITID,INSTNM\n001,Caf\xc3\xa9\n")
    df = read_csv_mixed_encoding(spark, scratch_dir)
    assert df.columns == ["UNITID", "INSTNM"]
    assert [tuple(r) for r in df.collect()] == [("001", "Café")]


def test_sql_text_attrition_parses_padded_credits(spark):
    from cohort_analytics.plans import attrition

    t = clean_tables(spark)
    got = attrition.attrition_list_sql(t["students"], t["enrollments"], "Fall 2025", "Spring 2026")
    assert [(r.student_id, r.credits_enrolled) for r in got.collect()] == [("1", 15)]


def test_runner_stops_at_the_first_failure_and_reruns_cleanly(spark, data_root, scratch_dir):
    from cohort_analytics.sources import current_export

    source = os.path.join(data_root, "sf0.001")
    partial = os.path.join(scratch_dir, "tables")
    os.makedirs(partial)
    # Only the roster is present, so the survey merge fails.
    os.symlink(os.path.join(source, "loss_roster.parquet"), os.path.join(partial, "loss_roster.parquet"))
    out = os.path.join(scratch_dir, "out")
    report = pipeline.run_all_jobs(spark, partial, out).collect()
    assert [(j, s) for j, _, s, _ in report] == [("loss_profile", "succeeded"), ("survey_merge", "failed"),
                                                 ("address_audit", "not_run"), ("records_attrition", "not_run")]
    assert [n for *_, n in report] == [spark.read.parquet(f"{source}/loss_roster.parquet").count(), None, None, None]
    pipeline.run_all_jobs(spark, partial, out)
    again = spark.read.options(header="true", multiLine="true", escape='"').csv(
        current_export(spark, f"{out}/loss_profile/loss_roster_enriched"))
    assert again.count() == report[0][3]


def test_loaded_enrollments_are_partitioned_by_term_and_pruned(spark, scratch_dir):
    from cohort_analytics.plans import attrition

    records.load_validated(clean_tables(spark), scratch_dir)
    loaded = records.loaded_records(spark, scratch_dir)
    assert loaded["enrollments"].columns == ["enrollment_id", "student_id", "term", "credits_enrolled",
                                             "registered_flag", "recorded_at"]
    assert dict(loaded["enrollments"].dtypes)["term"] == "string"
    result = attrition.attrition_list(loaded["students"], loaded["enrollments"])
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(term" in plan
    assert result.count() == 1


def test_survey_merge_from_csv_extracts_matches_the_table_merge(spark, data_root, scratch_dir):
    from cohort_analytics.functions import normalize_missing
    from cohort_analytics.plans import surveys

    frames = surveys.read_surveys(spark, os.path.join(data_root, "sf0.001"))
    for name, df in frames.items():
        write_csv(df, os.path.join(scratch_dir, "csv", name))
    got = surveys.institution_outcomes_from_csv(spark, os.path.join(scratch_dir, "csv"),
                                                os.path.join(scratch_dir, "out"))
    want = surveys.outcomes_table({n: normalize_missing(df) for n, df in frames.items()})
    assert got.columns == want.columns
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_new_versions_never_land_on_unfinished_folders(spark, scratch_dir):
    from cohort_analytics.sources.versioned import committed_versions

    os.makedirs(version_path(scratch_dir, 0))  # an unfinished earlier write
    first = write_version(spark.createDataFrame([(1,)], "x int"), scratch_dir)
    second = write_version(spark.createDataFrame([(2,)], "x int"), scratch_dir)
    assert (first, second) == (1, 2)
    assert committed_versions(spark, scratch_dir) == [1, 2]
    assert [r.x for r in read_latest(spark, scratch_dir).collect()] == [2]


def test_current_export_is_the_latest_committed_one(spark, scratch_dir):
    from cohort_analytics.sources import current_export

    first = write_csv(spark.createDataFrame([("a",)], "v string"), scratch_dir)
    second = write_csv(spark.createDataFrame([("b",)], "v string"), scratch_dir)
    assert first != second and current_export(spark, scratch_dir) == second
    assert [r.v for r in read_csv_text(spark, current_export(spark, scratch_dir)).collect()] == ["b"]


def test_clean_load_stores_sound_rows_that_pass_validation(spark, data_root, scratch_dir):
    tables = records.read_records(spark, os.path.join(data_root, "odd"))
    counts = clean_load.load_sound(tables, scratch_dir).collect()
    stored = read_table_set(spark, scratch_dir)
    assert not records.violation_counts({t: stored[t] for t in tables}).filter("violations > 0").collect()
    for table, rows in tables.items():
        assert sum(r["rows"] for r in counts if r.table_name == table) == rows.count()
        aside = stored[f"{table}_set_aside"].selectExpr("coalesce(sum(copies), 0)").first()[0]
        assert stored[table].count() + aside == rows.count()


def test_clean_load_compares_rows_that_share_or_lack_a_key(spark, scratch_dir):
    # Records made up for this test.
    students = [("1", "Ada", "Fall 2024", "Y")] * 2 + [
        ("2", "Bo", "Fall 2024", "N"), ("2", "Cy", "Fall 2024", "N"), (None, "Di", "Fall 2024", "N"), (None, "Di", "Fall 2024", "N"),
        (None, "Ed", "Fall 2024", "N"), ("NA", "Flo", "Fall 2024", "N"), ("NA", "Gil", "Fall 2024", "?"), ("3", "Hal", "Fall 2024", "N")]
    enrollments = [
        ("a", "1", "12.0", 1), ("a", "1", "x", 2), ("b", "1", "x", 1), ("b", "1", "9", 1), ("c", "1", "9", 1), ("c", "3", "9", 1),
        ("c", "3", "9", 1), ("d", "2", "9", 1), ("e", "9", "9", 1), ("e", "9", "9", 1), ("f", None, "9", 1), (None, "3", "9", 1), ("g", "3", "9", 1)]
    tables = {
        "students": spark.createDataFrame(students, "student_id string, first_name string, entry_term string, athlete_flag string")
        .selectExpr("student_id", "first_name", "'Moe' last_name", "entry_term", "'OH' state_residence", "athlete_flag"),
        "enrollments": spark.createDataFrame(enrollments, "enrollment_id string, student_id string, credits_enrolled string, day int")
        .selectExpr("enrollment_id", "student_id", "'Fall 2024' term", "credits_enrolled", "'Y' registered_flag",
                    "timestamp_seconds(day) recorded_at"),
        "degrees": spark.createDataFrame([("x", "1"), ("y", "2")], "degree_id string, student_id string")
        .selectExpr("degree_id", "student_id", "'Fall 2025' grad_term", "'BS' degree_awarded"),
    }
    counts = clean_load.load_sound(tables, scratch_dir)
    assert {tuple(r) for r in counts.collect()} == {
        ("students", "loaded", 5), ("students", "repeat", 2), ("students", "conflict", 2), ("students", "bad_flag", 1),
        ("enrollments", "superseded", 1), ("enrollments", "bad_credits", 2), ("enrollments", "conflict", 2), ("enrollments", "repeat", 2),
        ("enrollments", "unknown_student", 2), ("enrollments", "missing_value", 1), ("enrollments", "loaded", 3),
        ("degrees", "loaded", 1), ("degrees", "unknown_student", 1)}
    # Counted in the stored tables, without going through all judged rows again.
    assert counts.inputFiles() and all(scratch_dir in f for f in counts.inputFiles())


def test_quarantine_stores_two_tables(spark, data_root, scratch_dir):
    tables_dir, made = os.path.join(data_root, "odd"), f"{scratch_dir}/empty"
    rows = records.enrollment_quarantine(spark, tables_dir, f"{scratch_dir}/odd")
    stored, source = read_table_set(spark, f"{scratch_dir}/odd"), spark.read.parquet(f"{tables_dir}/enrollments.parquet")
    assert stored["clean"].columns == source.columns and stored["quarantined"].columns == [*source.columns, "reason"]
    assert stored["clean"].count() + stored["quarantined"].count() == rows.count() == source.count()
    assert stored["quarantined"].filter("reason is null").count() == 0
    for table in ("students", "enrollments"):  # extracts without rows
        spark.read.parquet(f"{tables_dir}/{table}.parquet").limit(0).write.parquet(f"{made}/{table}.parquet")
    assert records.enrollment_quarantine(spark, made, f"{scratch_dir}/none").count() == 0


def test_jobs_give_the_same_report_from_csv(spark, data_root, scratch_dir):
    tables_dir, extracts = os.path.join(data_root, "sf0.001"), f"{scratch_dir}/csv extracts"
    for table in [*surveys.TAGS, "loss_roster", "student_addresses", *records.KEYS]:
        rows = spark.read.parquet(f"{tables_dir}/{table}.parquet")
        rows.write.options(**WRITE_OPTIONS).csv(f"{extracts}/{table}")
    spark.read.parquet(f"{tables_dir}/zip_state_weights.parquet").write.parquet(f"{extracts}/zip_state_weights.parquet")
    found = pipeline.run_all_jobs_from_csv(spark, extracts, f"{scratch_dir}/a").collect()
    expected = pipeline.run_all_jobs(spark, tables_dir, f"{scratch_dir}/b").collect()
    assert [r[:4] for r in found] == [tuple(r) for r in expected]
    assert all((r.error is not None) == (r.status == "failed") for r in found)
