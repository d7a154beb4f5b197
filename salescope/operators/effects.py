"""How much each attribute explains of a value once the other attributes are accounted for.

Rows are first reduced to one per combination of categories, then to the least-squares system: one number for every
two levels. Only that system, bounded by ``MAX_LEVELS``, reaches the driver, which solves it once per term.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.numeric import beta_upper_f_p
from salescope.session import materialize

#: Most levels of all categories together.
MAX_LEVELS = 2_000
_RESULT = "term string, df bigint, sum_sq double, rss double, left_df bigint"


def _system(df: DataFrame, categories: Sequence[str], numbers: Sequence[str]) -> tuple[dict, dict]:
    """Sums of products of every two columns of the model, numbers taken from their means, and those means.

    A column is (name, level) for a category, (name, None) for a number and ("", None) for the intercept.
    """
    stats = [F.count("*").cast("double").alias("n"), *[F.avg(x).alias(f"mean_{i}") for i, x in enumerate(numbers)]]
    both = list(combinations_with_replacement(range(len(numbers)), 2))
    cells = materialize(df.groupBy(*[F.col(c).alias(f"level_{i}") for i, c in enumerate(categories)]).agg(*stats, *[(F.covar_pop(numbers[i], numbers[j]) * F.count("*")).alias(f"within_{i}_{j}") for i, j in both]))
    size = cells.agg(*[F.count_distinct(f"level_{i}").alias(f"level_{i}") for i in range(len(categories))], *[(F.sum(F.col("n") * F.col(f"mean_{i}")) / F.sum("n")).alias(f"mean_{i}") for i in range(len(numbers))]).first()
    if sum(size[f"level_{i}"] for i in range(len(categories))) > MAX_LEVELS:
        raise ValueError(f"the categories {', '.join(categories)} have over {MAX_LEVELS} levels together")
    means = {x: size[f"mean_{i}"] for i, x in enumerate(numbers)}
    one, none = F.lit(1.0), F.lit(None).cast("string")
    columns = [("", none, one, None)] + [(c, F.col(f"level_{i}"), one, None) for i, c in enumerate(categories)]
    columns += [(x, none, F.col(f"mean_{i}") - F.lit(means[x]), i) for i, x in enumerate(numbers)]
    products = []
    for (a, level_a, value_a, i), (b, level_b, value_b, j) in combinations_with_replacement(columns, 2):
        value = F.col("n") * value_a * value_b + (F.col(f"within_{i}_{j}") if i is not None and j is not None else 0)
        products.append(F.struct(F.lit(a).alias("a"), level_a.alias("level_a"), F.lit(b).alias("b"), level_b.alias("level_b"), value.alias("value")))
    sums = cells.select(F.explode(F.array(*products)).alias("p")).groupBy("p.a", "p.level_a", "p.b", "p.level_b").agg(F.sum("p.value").alias("value"))
    return {((r.a, r.level_a), (r.b, r.level_b)): r.value for r in sums.collect()}, means


def _fit(products: np.ndarray, with_y: np.ndarray, yy: float) -> tuple[int, float]:
    """Rank and residual sum of squares of the least-squares fit."""
    if not len(with_y):
        return 0, yy
    scale = 1 / np.sqrt(np.diag(products))
    sizes, axes = np.linalg.eigh(products * np.outer(scale, scale))
    real = sizes > 1e-10 * sizes[-1]
    return int(real.sum()), max(yy - float(((axes.T @ (with_y * scale))[real] ** 2 / sizes[real]).sum()), 0.0)


def term_effects(df: DataFrame, value: str, categories: Sequence[str], numbers: Sequence[str], alpha: float = 0.05) -> DataFrame:
    """One row per term: its F-test against the least-squares model of ``value`` without it.

    Rows with a NULL or NaN in any of the columns are left out. A term that adds nothing to the others' rank has df 0; its
    test is NULL, as are all tests where the model fits every row or has no rows to spare.
    """
    terms = [*categories, *numbers]
    rows = df.select(*[F.col(c) for c in categories], *[F.col(c).cast("double").alias(c) for c in (*numbers, value)]).dropna(subset=[*terms, value])
    sums, means = _system(rows, categories, [*numbers, value])
    n, y = sums.get((("", None), ("", None)), 0.0), (value, None)
    columns = [a for a, b in sums if a == b and a != y]
    # the most frequent level of a category is what its others are compared with
    base = {max((a for a in columns if a[0] == c), key=lambda a: (sums[a, a], a), default=None) for c in categories}
    columns = sorted((a for a in columns if a not in base and sums[a, a] > 1e-24 * n * means.get(a[0], 0.0) ** 2), key=str)
    full = np.array([[sums.get((a, b), sums.get((b, a), 0.0)) for b in columns] for a in columns])
    with_y = np.array([sums.get((a, y), 0.0) for a in columns])
    yy = sums.get((y, y), 0.0)
    rank, rss = _fit(full, with_y, yy)
    rss = rss if rss > 1e-12 * yy else 0.0
    found = []
    for term in terms:
        kept = [i for i, a in enumerate(columns) if a[0] != term]
        less, without = _fit(full[np.ix_(kept, kept)] if kept else full, with_y[kept], yy)
        found.append((term, rank - less, max(without - rss, 0.0) if rank > less else 0.0, rss, int(n) - rank))
    out = df.sparkSession.createDataFrame(found, _RESULT)
    tested = (F.col("df") > 0) & (F.col("left_df") > 0) & (F.col("rss") > 0)
    out = out.withColumn("f", F.when(tested, F.try_divide(F.col("sum_sq") / F.col("df"), F.col("rss") / F.col("left_df"))))
    out = out.withColumn("p_value", beta_upper_f_p(F.col("f"), F.col("df"), F.col("left_df")))
    share = F.when(tested, F.col("sum_sq") / (F.col("sum_sq") + F.col("rss")))
    return out.select("term", "df", "sum_sq", "f", "p_value", share.alias("partial_eta_sq"), (F.col("p_value") < alpha).alias("significant"))
