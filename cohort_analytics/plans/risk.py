"""Risk that a fall registrant does not register the following spring.

Examples are (student, fall term F = 'Fall Y') pairs with a counting
registration in F, for every fall whose following spring occurs in the
enrollments.  Features use the students row and registrations up to and
including F only (never later terms, the loss roster or degrees), and only
what is known a month into F: credits and rows of F, earlier terms, the
preceding spring and summer, and whether F's registration was recorded late.  A
gradient-boosted tree model from Spark ML is trained on falls before the
scoring fall and scores the scoring fall; all feature engineering is
DataFrame aggregation, and training is distributed by Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_analytics.functions import (
    integral_value,
    is_counting_registration,
    regular_seq,
    strip,
    term_seq,
)
from cohort_analytics.session import shared_dir
from cohort_analytics.sources import read_table

PLACEHOLDER_ID = "999999999"
SCORE_FALL = "Fall 2025"
#: Examples that a task of the training holds in memory, at most.
TASK_EXAMPLES = 500_000

FEATURES = [
    "fall_credits", "credits_known", "fall_rows", "fall_flag_n", "prior_terms", "terms_since_entry",
    "first_fall", "registered_prior_spring", "registered_summer", "athlete", "has_state",
    "record_lead_days", "late_record",
]


def examples(students: DataFrame, enrollments: DataFrame,
             placeholder: str = PLACEHOLDER_ID) -> DataFrame:
    """Feature rows with label for every (student, fall) example."""
    e = enrollments.filter(F.col("student_id").isNotNull() & (F.col("student_id") != placeholder)).select(
        "student_id", regular_seq(F.col("term")).alias("rseq"), term_seq(F.col("term")).alias("tseq"),
        is_counting_registration(F.col("registered_flag")).alias("counts"),
        integral_value(F.col("credits_enrolled")).alias("credits"), "recorded_at")
    springs = (enrollments.select(regular_seq(F.col("term")).alias("spring"))
               .filter(F.col("spring") % 2 == 0).distinct())
    falls = (e.filter(F.col("counts") & (F.col("rseq") % 2 == 1))
             .groupBy("student_id", F.col("rseq").alias("fall"))
             .agg(F.max("credits").alias("fall_credits"), F.count(F.lit(1)).alias("fall_rows"),
                  F.min("recorded_at").alias("first_recorded")))
    # Regular positions are bounded by the calendar: a few rows per year.
    falls = falls.join(F.broadcast(springs), F.col("spring") == F.col("fall") + 1, "left_semi")
    flag_n = (e.filter(~F.coalesce(F.col("counts"), F.lit(False)) & (F.col("rseq") % 2 == 1))
              .groupBy("student_id", F.col("rseq").alias("fall")).agg(F.count(F.lit(1)).alias("fall_flag_n")))
    regs = e.filter(F.col("counts")).select("student_id", "rseq", "tseq").distinct()
    hist = (falls.select("student_id", "fall").join(regs, "student_id")
            .groupBy("student_id", "fall").agg(
                F.count_if(F.col("rseq") < F.col("fall")).alias("prior_terms"),
                F.bool_or(F.col("rseq") == F.col("fall") - 1).alias("registered_prior_spring"),
                F.bool_or(F.col("tseq") == F.floor(F.col("fall") / 2) * 3 + 1).alias("registered_summer"),
                F.bool_or(F.col("rseq") == F.col("fall") + 1).alias("returned")))
    people = (students.filter(F.col("student_id").isNotNull()).groupBy("student_id").agg(
        F.min(regular_seq(F.col("entry_term"), summer_as_fall=True)).alias("entry"),
        F.bool_or(F.upper(strip(F.col("athlete_flag"))) == "Y").alias("athlete"),
        F.bool_or(F.upper(strip(F.col("state_residence"))).rlike("^[A-Z]{2}$")
                  & (F.upper(strip(F.col("state_residence"))) != "ZZ")).alias("has_state")))
    j = (falls.join(people, "student_id", "inner").join(hist, ["student_id", "fall"], "left")
         .join(flag_n, ["student_id", "fall"], "left"))
    year = F.floor(F.col("fall") / 2).cast("int")
    term_start = F.make_date(year, F.lit(8), F.lit(25))
    # Days from the fall's start to its first registration record, capped at
    # 31: by a month into the term a later record is known to be late, so
    # the feature never depends on anything after the fall.
    lead_days = F.least(F.datediff(F.col("first_recorded").cast("date"), term_start), F.lit(31))
    return j.select(
        "student_id",
        F.concat(F.lit("Fall "), year.cast("string")).alias("fall_term"),
        F.when(F.col("returned"), 0).otherwise(1).cast("int").alias("label"),
        F.coalesce(F.col("fall_credits"), F.lit(-1)).cast("double").alias("fall_credits"),
        F.col("fall_credits").isNotNull().cast("double").alias("credits_known"),
        F.col("fall_rows").cast("double").alias("fall_rows"),
        F.coalesce(F.col("fall_flag_n"), F.lit(0)).cast("double").alias("fall_flag_n"),
        F.coalesce(F.col("prior_terms"), F.lit(0)).cast("double").alias("prior_terms"),
        F.coalesce(F.col("fall") - F.col("entry"), F.lit(-1)).cast("double").alias("terms_since_entry"),
        F.coalesce(F.col("fall") == F.col("entry"), F.lit(False)).cast("double").alias("first_fall"),
        F.coalesce(F.col("registered_prior_spring"), F.lit(False)).cast("double").alias("registered_prior_spring"),
        F.coalesce(F.col("registered_summer"), F.lit(False)).cast("double").alias("registered_summer"),
        F.coalesce(F.col("athlete"), F.lit(False)).cast("double").alias("athlete"),
        F.coalesce(F.col("has_state"), F.lit(False)).cast("double").alias("has_state"),
        lead_days.cast("double").alias("record_lead_days"),
        (lead_days > 30).cast("double").alias("late_record"),
        F.col("fall").alias("_fall"),
    )


def classifier(kind: str = "gbt", seed: int = 7):
    """The Spark ML estimator: gradient-boosted trees or logistic regression."""
    if kind == "logistic":
        return LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.001)
    return GBTClassifier(labelCol="label", featuresCol="features", maxIter=20, maxDepth=2, seed=seed)


def spread(examples: DataFrame) -> DataFrame:
    """Saved examples in partitions of at most about ``TASK_EXAMPLES``."""
    parts = -(-examples.count() // TASK_EXAMPLES)
    return examples.repartition(parts) if parts > examples.rdd.getNumPartitions() else examples


def score_fall(data: DataFrame, fall: str = SCORE_FALL, kind: str = "gbt") -> DataFrame:
    """Train on falls before ``fall``; score the examples of ``fall``."""
    fall_pos = int(fall.split()[1]) * 2 + 1
    # Materialise the features once in the shared checkpoint folder: training
    # passes over them many times, and a lost executor then recomputes from
    # the saved rows rather than from the raw extracts.
    shared_dir(data.sparkSession)
    data = data.fillna(0.0, subset=FEATURES).checkpoint()
    train = spread(data.filter(F.col("_fall") < fall_pos))
    test = data.filter(F.col("_fall") == fall_pos)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        classifier(kind),
    ]).fit(train)
    scored = model.transform(test)
    return scored.select("student_id", "fall_term", "label",
                         vector_to_array(F.col("probability"))[1].alias("score"))


def attrition_risk_model(spark: SparkSession, tables_dir: str, fall: str = SCORE_FALL,
                         kind: str = "gbt") -> DataFrame:
    data = examples(read_table(spark, tables_dir, "students"), read_table(spark, tables_dir, "enrollments"))
    return score_fall(data, fall, kind)
