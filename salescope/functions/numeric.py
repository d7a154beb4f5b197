"""Numeric expressions: exact money sums, missing-value tests and p-values.

p-values use the regularized incomplete beta function of the Commons Math library that ships with
Spark, called through ``try_reflect``. They are applied to aggregated rows only, never per input row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

MONEY = "decimal(38,4)"


def money_sum(c: str | Column) -> Column:
    """Exact sum of a money column (at most four decimals) returned as DOUBLE; NULLs count as 0.

    Summing decimals makes the total independent of partitioning and row order, so the same
    lines always give the same bits.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c.cast(MONEY)), F.lit(0).cast(MONEY)).cast("double")


def is_missing(c: str | Column, dtype: DataType) -> Column:
    """NULL, or NaN for floating columns."""
    c = F.col(c) if isinstance(c, str) else c
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _reg_beta(x: Column, a: Column, b: Column) -> Column:
    return F.call_function(
        "try_reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        a.cast("double"),
        b.cast("double"),
    ).cast("double")


def t_test_p_from_r(r: Column, n: Column) -> Column:
    """Two-sided p-value of a correlation r on n pairs: I(1 - r^2; (n-2)/2, 1/2).

    NULL when n < 3 or r is NULL; 0 when |r| = 1.
    """
    p = _reg_beta(F.lit(1.0) - r * r, (n - 2) / F.lit(2.0), F.lit(0.5))
    return (
        F.when(n.isNull() | (n < 3) | r.isNull(), F.lit(None).cast("double"))
        .when(F.abs(r) >= 1.0, F.lit(0.0))
        .otherwise(p)
    )


def beta_upper_f_p(f: Column, df1: Column, df2: Column) -> Column:
    """Upper tail of the F distribution: I(df2 / (df2 + df1*f); df2/2, df1/2)."""
    x = F.try_divide(df2, df2 + df1 * f)
    return F.when(f.isNull() | df1.isNull() | df2.isNull(), F.lit(None).cast("double")).otherwise(
        _reg_beta(x, df2 / F.lit(2.0), df1 / F.lit(2.0))
    )


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of Student's t: I(df / (df + t^2); df/2, 1/2). NULL when t is NULL."""
    return F.when(t.isNotNull(), _reg_beta(df / (df + t * t), df / F.lit(2.0), F.lit(0.5)))
