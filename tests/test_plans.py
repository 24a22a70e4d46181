"""Physical plans: the shapes the jobs are designed to have at scale.

Automatic broadcasting is switched off here so the plans are the ones large
inputs would get.
"""

import os
import re

import pytest

from pyspark.sql import functions as F

from cohort_analytics.operators.components import star_edges
from cohort_analytics.operators.constraints import orphan_rows
from cohort_analytics.plans import addresses, attrition, history, programs, records, surveys
from cohort_analytics.sources.sql import sql_over_tables


@pytest.fixture
def large_plans(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    old_aqe = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    spark.conf.set("spark.sql.adaptive.enabled", old_aqe)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def no_python_or_cartesian(p):
    assert "Python" not in p and "ArrowEval" not in p
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_attrition_reads_one_fall_and_stays_in_the_jvm(spark, data_root, large_plans):
    d = os.path.join(data_root, "sf0.001")
    p = plan(attrition.attrition_list(spark.read.parquet(f"{d}/students.parquet"),
                                      spark.read.parquet(f"{d}/enrollments.parquet")))
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(term,Fall 2025\)", p)
    assert p.count("SortMergeJoin") == 1
    no_python_or_cartesian(p)


@pytest.fixture
def splitting(spark):
    """Small limits, so that small tables show how large ones are split."""
    wanted = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
              "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
              "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    old = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_an_id_with_most_rows_is_split(spark, splitting):
    # Made-up records, half of which carry one student id.
    ids = F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise((F.col("id") % 4000).cast("string"))
    rows = spark.range(0, 40_000, 1, 8).select(
        F.col("id").cast("string").alias("enrollment_id"), ids.alias("student_id"), F.lit("Fall 2025").alias("term"),
        F.sha2(F.col("id").cast("string"), 256).alias("credits_enrolled"), F.lit("Y").alias("registered_flag"),
        F.current_timestamp().alias("recorded_at"))
    students = rows.select("student_id").distinct().select(
        "student_id", F.lit("A").alias("first_name"), F.lit("B").alias("last_name"), F.lit("Fall 2025").alias("entry_term"),
        F.lit("OH").alias("state_residence"), F.lit("Y").alias("athlete_flag"))
    for name, df, expected in (
            ("attrition", attrition.attrition_list(students, rows), 40_000),
            ("attrition by SQL", attrition.attrition_list_sql(students, rows), 40_000),
            ("every fall", attrition.attrition_all_falls(
                students, rows.union(rows.limit(1).withColumn("term", F.lit("Spring 2026")).withColumn("student_id", F.lit("-")))), 40_000),
            ("quarantine", records.quarantine(rows, students), 40_000),
            ("orphans", orphan_rows(rows, students.filter("student_id <> 'hot'"), "t", "enrollment_id", "student_id", "student_id"), 20_000),
            ("stars", star_edges(rows.select("student_id", F.col("enrollment_id").cast("long").alias("n")), ["student_id"], "n"), None)):
        got = df.collect()
        assert "skew=true" in plan(df), name
        assert expected is None or len(got) == expected, name


def test_survey_merge_shuffles_each_input_once(spark, data_root, large_plans):
    d = os.path.join(data_root, "sf0.001")
    p = plan(surveys.outcomes_table(surveys.read_surveys(spark, d)))
    assert len(re.findall(r"Exchange hashpartitioning\(UNITID", p)) == 5
    assert p.count("Exchange") == 5
    no_python_or_cartesian(p)


def test_zip_lookup_is_broadcast(spark, data_root, large_plans):
    d = os.path.join(data_root, "sf0.001")
    p = plan(addresses.audit_addresses(spark.read.parquet(f"{d}/student_addresses.parquet"),
                                       spark.read.parquet(f"{d}/zip_state_weights.parquet")))
    assert "BroadcastHashJoin" in p
    no_python_or_cartesian(p)


def test_top_k_per_state_limits_before_the_shuffle(spark, data_root, large_plans):
    d = os.path.join(data_root, "sf0.001")
    p = plan(surveys.top_completion_by_state(spark, d))
    assert "WindowGroupLimit" in p
    no_python_or_cartesian(p)


def test_subtotals_are_counted_without_another_distinct(spark, data_root, large_plans):
    above = plan(programs.fall_retention_cube(spark, os.path.join(data_root, "sf0.001"))).split("Generate")[0]
    assert above.count("HashAggregate") == 2


def test_programs_are_found_in_one_shuffle_by_student(spark, data_root, large_plans):
    p = plan(programs.fall_retention_cube(spark, os.path.join(data_root, "sf0.001")))
    # Registrants, declarations and traits are each made distinct, then moved to their student.
    assert len(re.findall(r"Exchange hashpartitioning\((?:student_id|_declarer)#", p)) == 6
    assert len(re.findall(r"FileScan parquet \[student_id#\d+,program_title", p)) == 1
    no_python_or_cartesian(p)


def test_quarantine_sorts_rows_without_normalised_copies(spark, data_root, large_plans):
    d = os.path.join(data_root, "sf0.001")
    above, below = plan(records.quarantine(spark.read.parquet(f"{d}/enrollments.parquet"),
                                           spark.read.parquet(f"{d}/students.parquet"))).split("SortMergeJoin")
    assert " AS _term#" in above and " AS _term#" not in below


def test_versions_of_a_registration_are_shuffled_once(spark, data_root, large_plans):
    p = plan(history.attrition_by_report_date(spark, os.path.join(data_root, "sf0.001")))
    assert len(re.findall(r"Exchange hashpartitioning\(enrollment_id", p)) == 1


def test_sql_text_attrition_becomes_an_anti_join(spark, data_root, large_plans):
    d = os.path.join(data_root, "sf0.001")
    tables = {t: spark.read.parquet(f"{d}/{t}.parquet") for t in ("students", "enrollments")}
    away = plan(sql_over_tables(spark, attrition.AWAY_SPARK_SQL, tables, {"fall": "Fall 2025", "spring": "Spring 2026"}))
    assert "LeftAnti" in away
    for p in (away, plan(attrition.term_attrition_sql(spark, d))):
        no_python_or_cartesian(p)


def test_lookup_broadcast_falls_back_above_its_bound(spark, large_plans):
    from pyspark.sql import functions as F

    from cohort_analytics.operators.lookup import lookup_with_default

    facts = spark.range(100).select(F.col("id").cast("string").alias("k"))
    lookup = spark.range(50).select(F.col("id").cast("string").alias("key"), F.lit("v").alias("value"))
    small = plan(lookup_with_default(facts, F.col("k"), lookup, "key", "value", "out", "NA", max_rows=1000))
    big = plan(lookup_with_default(facts, F.col("k"), lookup, "key", "value", "out", "NA", max_rows=10))
    assert "BroadcastHashJoin" in small
    assert "BroadcastHashJoin" not in big and "SortMergeJoin" in big


def test_command_line_takes_terms(spark, data_root, scratch_dir, capsys):
    from cohort_analytics.__main__ import main
    from cohort_analytics.plans.attrition import attrition_excluding_graduates

    tables = os.path.join(data_root, "sf0.001")
    main(["attrition_excluding_graduates", tables, "--fall", "Fall 2023", "--spring", "Spring 2024", "--out", scratch_dir])
    got = spark.read.parquet(capsys.readouterr().out.strip())
    expected = attrition_excluding_graduates(spark, tables, "Fall 2023", "Spring 2024")
    assert got.count() > 0 and got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0
    with pytest.raises(SystemExit):
        main(["state_agreement", tables, "--fall", "Fall 2023"])
    assert "does not take --fall" in capsys.readouterr().err


def test_command_line_fails_with_the_violations(spark, data_root, capsys):
    from cohort_analytics.__main__ import main

    with pytest.raises(SystemExit) as stopped:
        main(["validated_load", os.path.join(data_root, "odd")])
    assert stopped.value.code == 1
    assert "primary_key" in capsys.readouterr().err


def test_writing_needs_a_shared_folder():
    from types import SimpleNamespace

    from cohort_analytics.session import shared_dir

    bare = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default),
                           sparkContext=SimpleNamespace(getCheckpointDir=lambda: None))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(bare)
