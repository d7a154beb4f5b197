"""Attribute effects against least squares on the written-out design."""

import numpy as np
import pytest

from salescope.operators.effects import term_effects
from salescope.plans.exploration import sales_driver_effects
from salescope.sources import read_order_lines


def expected(rows, categories, numbers):
    """{term: (df, sum_sq, f)}; the value stands last in each row."""
    y = np.array([r[-1] for r in rows], float)

    def fit(leave_out):
        parts = [np.ones((len(rows), 1))]
        for i, name in enumerate([*categories, *numbers]):
            if name != leave_out:
                x = [r[i] for r in rows]
                parts.append(np.array([[v == level for level in sorted(set(x))] for v in x], float) if name in categories else np.array(x, float)[:, None])
        design = np.hstack(parts)
        solution, _, rank, _ = np.linalg.lstsq(design, y, rcond=1e-10)
        return rank, ((y - design @ solution) ** 2).sum()

    rank, rss = fit(None)
    found = {}
    for term in [*categories, *numbers]:
        less, without = fit(term)
        df = int(rank - less)
        found[term] = (df, without - rss if df else 0.0, (without - rss) / df / (rss / (len(rows) - rank)) if df else None)
    return found


def check(got, want):
    assert [r.term for r in got] == list(want)
    for r in got:
        df, sum_sq, f = want[r.term]
        assert r.df == df and r.sum_sq == pytest.approx(sum_sq, rel=1e-6, abs=1e-6)
        assert r.f == (pytest.approx(f, rel=1e-6) if f is not None else None)


def test_order_attributes_match_least_squares(spark, sf_small):
    categories, numbers = ["state", "sub_category", "ship_mode", "segment"], ["quantity", "discount"]
    rows = read_order_lines(spark, sf_small).select(*categories, *numbers, "sales").dropna().collect()
    got = sales_driver_effects(spark, sf_small).collect()
    check(got, expected(rows, categories, numbers))
    assert all(r.significant == (r.p_value < 0.05) and 0 <= r.partial_eta_sq <= 1 for r in got)


def test_terms_that_repeat_each_other_have_no_effect_of_their_own(spark):
    # made-up rows: "twin" renames the values of "kind", and "same" never changes
    rng = np.random.default_rng(3)
    rows = [("abc"[i % 3], "xyz"[i % 3], float(rng.normal()), 0.1, float(rng.normal() + i % 3)) for i in range(60)]
    df = spark.createDataFrame(rows, "kind string, twin string, size double, same double, value double")
    got = term_effects(df, "value", ["kind", "twin"], ["size", "same"]).collect()
    check(got, expected(rows, ["kind", "twin"], ["size", "same"]))
    assert [r.df for r in got] == [0, 0, 1, 0] and got[0].p_value is None and got[0].sum_sq == 0


def test_empty_table_and_perfect_fit_have_no_test(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0), ("b", 2.0, 4.0), ("a", 3.0, 6.0), ("b", 5.0, 10.0)], "kind string, size double, value double")
    for rows in (df, df.limit(0)):
        assert [(r.term, r.f, r.significant) for r in term_effects(rows, "value", ["kind"], ["size"]).collect()] == [("kind", None, None), ("size", None, None)]
