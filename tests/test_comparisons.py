"""Exact limits, matched pairs and redaction bounds against direct computation."""

import math
import random
from itertools import product

import numpy as np
import pytest

from cohort_analytics.operators import binomial
from cohort_analytics.operators.nearest import nearest_in_plane
from cohort_analytics.plans import comparisons, redaction
from cohort_analytics.plans.surveys import OUTCOMES
from cohort_analytics.sources import current_export, read_csv_text, read_table

rng = random.Random(8)


def above(hits, trials, chance):
    return sum(math.comb(trials, i) * chance ** i * (1 - chance) ** (trials - i) for i in range(hits, trials + 1))


def test_binomial_tails_and_limits():
    cases = [(k, n, p) for n in (1, 2, 9, 60, 300) for k in {0, 1, n // 3, n} for p in (0.0, 0.01, 0.2, 0.5, 0.97, 1.0)]
    hits, trials, chance = map(np.array, zip(*cases))
    assert binomial.tail(hits, trials, chance) == pytest.approx([above(*c) for c in cases], rel=1e-9, abs=1e-300)
    low, high = binomial.limits(hits, trials)
    # At a limit, a result as extreme as the one seen has a chance of 2.5 %.
    assert all(k == 0 or above(k, n, x) == pytest.approx(0.025) for k, n, x in zip(hits.tolist(), trials.tolist(), low))
    assert all(k == n or 1 - above(k + 1, n, x) == pytest.approx(0.025) for k, n, x in zip(hits.tolist(), trials.tolist(), high))


def test_flagged_programs_follow_from_their_p_values(spark, small_dir):
    rows = comparisons.unusual_program_losses(spark, small_dir).toPandas()
    for _, fall in rows.groupby("fall_term"):
        p = fall.p_value.to_numpy()
        expected = [min(1.0, min(len(p) * x / (p <= x).sum() for x in p[p >= own])) for own in p]
        assert fall.q_value.to_numpy() == pytest.approx(expected)
    assert (rows.flagged == (rows.q_value <= 0.05)).all() and (rows.rate_low <= rows.lost / rows.students).all()


def test_athletes_and_peers_are_alike(spark, data_root, scratch_dir):
    tables = f"{data_root}/sf0.01"
    pairs = comparisons.athlete_peer_comparison(spark, tables, scratch_dir).toPandas()
    traits = comparisons.student_traits(*[read_table(spark, tables, t) for t in ("students", "enrollments", "student_programs")]).toPandas()
    traits["fall_term"] = "Fall " + traits.fall.astype(str)
    traits = traits.set_index(["fall_term", "student_id"])
    one, two = (traits.loc[list(zip(pairs.fall_term, pairs[c]))] for c in ("athlete_id", "peer_id"))
    assert one.athlete.all() and not two.athlete.any() and one.index.is_unique and two.index.is_unique
    assert len(pairs) >= 0.95 * traits.athlete.sum()
    assert (one.lost.to_numpy() == pairs.athlete_lost).all() and (two.lost.to_numpy() == pairs.peer_lost).all()
    assert abs(one.credits.mean() - two.credits.mean()) <= 0.2 * traits.credits.std()
    for trait in ("entry_term", "state", "discipline"):
        for value, share in traits[trait].value_counts(normalize=True).items():
            assert abs((one[trait] == value).mean() - (two[trait] == value).mean()) <= 0.2 * (share * (1 - share)) ** 0.5
    report = read_csv_text(spark, current_export(spark, scratch_dir)).first()
    assert float(report.difference) == pytest.approx(pairs.athlete_lost.mean() - pairs.peer_lost.mean())


def test_redaction_bounds_are_those_of_all_fillings(spark):
    # Made-up rows of small counts.  Limits are below 7, so a greatest count that
    # grows with those tried has none.
    awards = [c for g in redaction.AWARDS for c in g]
    rows = []
    for i in range(60):
        held = {c: str(rng.randint(0, 2)) for c in OUTCOMES.counts}
        for c in rng.sample([*awards, *redaction.STATUSES, redaction.NO_AWARD], 4):
            held[c] = rng.choice(["R", " R ", "", None])
        rows.append({"UNITID": str(i), "OMCHRT": "10", **held})
    columns = ["UNITID", "OMCHRT", *OUTCOMES.counts]
    table = spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], ", ".join(f"{c} string" for c in columns))
    got = {(r.UNITID, r.column_name): (r.lower, r.upper, r.consistent) for r in redaction.redaction_bounds(table).collect()}
    expected = {}
    for r in rows:
        for cells in (awards, [*redaction.STATUSES, redaction.NO_AWARD]):
            hidden = [c for c in cells if not (r[c] or "").isdigit()]
            fits = {7: [], 8: []}
            for filling in product(range(9), repeat=len(hidden)):
                v = {c: int(r[c]) for c in cells if c not in hidden} | dict(zip(hidden, filling))
                sums = [sum(v[c] for c in g) for g in redaction.AWARDS] if cells is awards else None
                if sums == sorted(sums) if sums else v[redaction.NO_AWARD] == sum(v[c] for c in redaction.STATUSES):
                    for top in fits:
                        if max(filling, default=0) <= top:
                            fits[top].append(v)
            for c in hidden:
                if (r[c] or "").strip() == "R":
                    least, most, more = (f(v[c] for v in fits[top]) if fits[top] else None for f, top in ((min, 7), (max, 7), (max, 8)))
                    expected[r["UNITID"], c] = (least, most if most == more else None, bool(fits[7]))
    assert got == expected and len(got) > 60


def test_nearest_points_of_crowded_and_lonely_groups(spark):
    # Most points lie close together, some far off, some on the same spot.
    points = [(g, f"{g}{i}", rng.gauss(0, 1) ** 5, rng.choice([0.0, rng.random()])) for g, n in (("a", 150), ("b", 3), (None, 12), ("c", 1)) for i in range(n)]
    points += [("a", f"same{i}", 0.5, 0.5) for i in range(9)]
    rows = spark.createDataFrame([*points, ("a", "lost", None, 1.0)], "g string, id string, x double, y double")
    got = {}
    for r in nearest_in_plane(rows, "g", "id", "x", "y", 4).orderBy("rank").collect():
        got.setdefault((r.g, r.id), []).append((r.peer, r.distance))
    for g, i, x, y in points:
        near = sorted(math.hypot(x - a, y - b) for h, j, a, b in points if h == g and j != i)[:4]
        found = got.get((g, i), [])
        assert [d for _, d in found] == pytest.approx(near) and len({p for p, _ in found}) == len(near)
    assert nearest_in_plane(rows.limit(0), "g", "id", "x", "y", 4).count() == 0
