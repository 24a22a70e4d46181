"""Queries without an exact SQL statement, checked against brute force or laws."""

import os
import re

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from cohort_analytics.plans import addresses, identity, risk, surveys
from comparison import duck


def _mid(data_root):
    return os.path.join(data_root, "sf0.01")


def _rank_ok(values, q, returned, tol):
    values = np.sort(np.asarray(values))
    n = len(values)
    lo, hi = np.searchsorted(values, returned, "left"), np.searchsorted(values, returned, "right")
    target = q * n
    return (lo - tol * n) <= target <= (hi + tol * n)


def test_retention_percentiles_rank_error(spark, data_root):
    d = _mid(data_root)
    got = surveys.retention_percentiles_by_sector(spark, d).toPandas()
    con = duck(d)
    vals = con.execute(f"""
        SELECT h.SECTOR AS s, TRY_CAST(trim(e.RET_PCF) AS DOUBLE) AS v
        FROM ef_survey e JOIN (SELECT DISTINCT UNITID, SECTOR FROM hd_survey WHERE DEGGRANT = '1') h USING (UNITID)
        WHERE regexp_matches(e.RET_PCF, '{surveys.NUMBER_PATTERN}') AND TRY_CAST(trim(e.RET_PCF) AS DOUBLE) > 0
    """).df()
    assert len(got) == vals.s.nunique(dropna=False)
    for r in got.itertuples():
        v = vals[vals.s.isna()].v.values if r.Sector_Code is None else vals[vals.s == r.Sector_Code].v.values
        assert r.n == len(v)
        assert _rank_ok(v, 0.5, r.p50, 0.01) and _rank_ok(v, 0.9, r.p90, 0.01)


def key(df):
    return sorted(map(repr, df.itertuples(index=False)))


def test_stratified_sample_sizes_membership_and_seed(spark, data_root):
    d = _mid(data_root)
    audit = addresses._audit(spark, d).toPandas()
    a = addresses.address_audit_sample(spark, d, k=25, seed=1).toPandas()
    b = addresses.address_audit_sample(spark, d, k=25, seed=1).toPandas()
    c = addresses.address_audit_sample(spark, d, k=25, seed=2).toPandas()
    sizes = audit.groupby("State_From_ZIP", dropna=False).size()
    got = a.groupby("State_From_ZIP", dropna=False).size()
    for state, n in sizes.items():
        assert got.get(state, 0) == min(25, n)
    assert key(a) == key(b)
    assert key(a) != key(c)
    pool = pd.Series(key(audit)).value_counts()
    for row, n in pd.Series(key(a)).value_counts().items():
        assert n <= pool[row]


def test_risk_scores_beat_chance(spark, data_root):
    d = _mid(data_root)
    df = risk.attrition_risk_model(spark, d).toPandas()
    assert not df.duplicated(["student_id", "fall_term"]).any()
    assert set(df.fall_term) == {"Fall 2025"}
    assert df.score.between(0, 1).all()
    assert "999999999" not in set(df.student_id)
    ranks = pd.Series(df.score.values).rank().values
    pos = df.label.values == 1
    n1, n0 = pos.sum(), (~pos).sum()
    auc = (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)
    assert auc >= 0.58


def test_risk_training_tasks_hold_a_bounded_number_of_examples(spark, monkeypatch):
    monkeypatch.setattr(risk, "TASK_EXAMPLES", 100)
    rows = spark.range(1000).coalesce(1)
    parts = [r["count"] for r in risk.spread(rows).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(parts) == 1000 and max(parts) <= 110
    assert risk.spread(rows.limit(50)).rdd.getNumPartitions() == 1


def _union_find_clusters(students, addrs):
    par = {}

    def find(x):
        while par.setdefault(x, x) != x:
            par[x] = par[par[x]]
            x = par[x]
        return x

    def norm(s):
        if s is None:
            return None
        s = re.sub(r"\s+", " ", s).strip().lower()
        return s or None

    groups = {}
    for sid, f, l, e in students:
        k = (norm(f), norm(l), norm(e))
        if sid is not None and None not in k:
            groups.setdefault(("n",) + k, []).append(sid)
    for sid, a in addrs:
        if sid is not None and norm(a) is not None:
            groups.setdefault(("a", norm(a)), []).append(sid)
    for ids in groups.values():
        for x in ids[1:]:
            ra, rb = find(ids[0]), find(x)
            if ra != rb:
                par[max(ra, rb)] = min(ra, rb)
    comps = {}
    for x in list(par):
        comps.setdefault(find(x), set()).add(x)
    out = {}
    for ids in comps.values():
        if len(ids) > 1:
            m = min(ids, key=lambda s: s.encode())
            out.update({x: (m, len(ids)) for x in ids})
    return out


def test_duplicate_clusters_match_union_find(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    got = {r.student_id: (r.cluster_id, r.cluster_size)
           for r in identity.duplicate_student_clusters(spark, d).collect()}
    st = duckdb.sql(f"SELECT student_id, first_name, last_name, entry_term FROM '{d}/students.parquet'").fetchall()
    ad = duckdb.sql(f"SELECT Student_ID, Full_Address FROM '{d}/student_addresses.parquet'").fetchall()
    assert got == _union_find_clusters(st, ad)


def test_duplicate_clusters_follow_long_chains(spark):
    # Made-up people: a chain s0-s1 (name), s1-s2 (address), s2-s3 (name), ...
    students, addrs = [], []
    for i in range(12):
        sid = f"s{i:02d}"
        if i % 2 == 0:
            students += [(sid, f"Pat{i}", "Doe", "Fall 2020"), (f"s{i + 1:02d}", f" pat{i} ", "DOE", "fall 2020")]
        else:
            addrs += [(sid, f"{i} Elm  St"), (f"s{i + 1:02d}", f"{i} elm st ")]
    students.append(("z1", None, "Solo", "Fall 2020"))
    s = spark.createDataFrame(students + [("z2", "", "", "")], "student_id string, first_name string, "
                              "last_name string, entry_term string").withColumn("state_residence", F.lit(None))
    a = spark.createDataFrame(addrs, "Student_ID string, Full_Address string")
    got = {r.student_id: (r.cluster_id, r.cluster_size) for r in identity.clusters(s, a).collect()}
    assert got == {f"s{i:02d}": ("s00", 13) for i in range(13)}


def test_merge_row_count_equals_fanout_prediction(spark, data_root):
    d = _mid(data_root)
    frames = surveys.read_surveys(spark, d)
    merged = surveys.outcomes_table(frames).count()
    predicted = surveys.key_fanout(frames).agg(F.sum("merged_rows")).first()[0]
    assert merged == predicted
    manifest = {r.source: r for r in surveys.manifest(frames).collect()}
    assert manifest["institution_outcomes"].rows_kept == merged


def test_hot_key_split_gives_the_same_merge(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    frames = surveys.read_surveys(spark, d)
    plain = surveys.outcomes_table(frames)
    split = surveys.outcomes_table(frames, hot_rows=2)
    fan = surveys.key_fanout(frames).filter(F.col("om_rows") >= 2).count()
    assert fan > 0
    assert sorted(map(repr, plain.collect())) == sorted(map(repr, split.collect()))


def test_salted_left_join_keeps_unmatched_and_null_keys(spark):
    from cohort_analytics.operators.skew import left_join_salted

    left = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5)], "k string, l int")
    right = spark.createDataFrame([("a", i) for i in range(200)] + [("b", 20), (None, 30)], "k string, r int")
    got = sorted(map(repr, left_join_salted(left, right, "k", right.filter("k = 'a'")).collect()))
    want = sorted(map(repr, left.join(right, "k", "left").collect()))
    assert got == want


def test_missing_token_normalize_is_idempotent(spark, data_root):
    from cohort_analytics.functions import normalize_missing

    once = addresses.missing_token_normalize(spark, os.path.join(data_root, "odd"))
    twice = normalize_missing(once)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))


def test_merged_measures_are_never_null(spark, data_root):
    merged = surveys.outcomes_table(surveys.read_surveys(spark, os.path.join(data_root, "odd")))
    measures = [c for c, t in merged.dtypes if t in ("bigint", "double")]
    assert len(measures) == 27
    row = merged.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in measures]).first()
    assert all(v == 0 for v in row)


def test_anti_and_semi_joins_partition_the_fall_registrations(spark, data_root):
    d = os.path.join(data_root, "odd")
    e = spark.read.parquet(f"{d}/enrollments.parquet")
    fall = e.filter((F.col("term") == "Fall 2025") & (F.col("registered_flag") == "Y"))
    back = e.filter((F.col("term") == "Spring 2026") & (F.col("registered_flag") == "Y")).select("student_id").distinct()
    away = fall.join(back, "student_id", "left_anti").count()
    returned = fall.join(back, "student_id", "left_semi").count()
    with_id = fall.filter(F.col("student_id").isNotNull()).count()
    assert away + returned == fall.count()
    assert returned <= with_id
