"""Hidden counts against all tables that fit the shown ones."""

import random
from itertools import product

from cohort_analytics.operators.disclosure import hidden_places
from cohort_analytics.plans.publishing import LEAST_SHOWN, publishable_loss_table
from cohort_analytics.sources import read_table

rng = random.Random(6)


def with_totals(cells, rows, columns):
    out = dict(cells)
    out |= {(r, None): sum(cells[r, c] for c in columns) for r in rows} | {(None, c): sum(cells[r, c] for r in rows) for c in columns}
    return out | {(None, None): sum(cells.values())}


def computable(counts, hidden, rows, columns, top):
    """Hidden numbers that are the same in every table with these shown numbers."""
    places = [(r, c) for r in rows for c in columns]
    seen = {p: set() for p in hidden}
    for filling in product(*[range(top) if p in hidden else [counts[p]] for p in places]):
        table = with_totals(dict(zip(places, filling)), rows, columns)
        if all(table[p] == n for p, n in counts.items() if p not in hidden):
            for p in hidden:
                seen[p].add(table[p])
    return {p for p, values in seen.items() if len(values) == 1}


def test_hidden_counts_cannot_be_computed_and_none_is_hidden_needlessly():
    # Made-up tables.
    for _ in range(150):
        rows, columns = "ab"[:rng.randint(1, 2)], "xyz"[:rng.randint(1, 3)]
        counts = with_totals({(r, c): rng.choice([0, 0, 1, 2, 3, 4]) for r in rows for c in columns}, rows, columns)
        hidden = hidden_places(counts, 3)
        small = {p for p, n in counts.items() if 0 < n < 3}
        assert small <= hidden and (small or not hidden)
        assert not computable(counts, hidden, rows, columns, 7)
        for p in hidden - small:
            assert computable(counts, hidden - {p}, rows, columns, 7)


def test_published_tables_are_whole(spark, small_dir):
    got = publishable_loss_table(spark, small_dir).toPandas()
    assert read_table(spark, small_dir, "loss_roster").select("TERM_LOST").distinct().count() == got.term_lost.nunique()
    assert got.losses.dropna().isin(range(1, LEAST_SHOWN)).sum() == 0
    for _, term in got.groupby("term_lost"):
        assert len(term) == (term.program.nunique() + 1) * (term.class_level.nunique() + 1)
