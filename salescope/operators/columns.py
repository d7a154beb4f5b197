"""Column-level operators: strict column removal and feature/target selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove the named columns; naming a column that does not exist is an error
    (``DataFrame.drop`` would silently ignore it)."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.drop(*columns)


def feature_columns(df: DataFrame, target: str, exclude: Sequence[str] = ()) -> list[str]:
    """Every column except the target and the excluded ones (keys, dates), in table order."""
    skip = {target, *exclude}
    return [c for c in df.columns if c not in skip]
