import pytest

from salescope.operators.columns import drop_columns, feature_columns
from salescope.sources import FEATURE_COLUMNS, FEATURE_TABLE_SCHEMA


def test_drop_columns_rejects_unknown_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert drop_columns(df, ["b"]).columns == ["a", "c"]
    with pytest.raises(ValueError):
        drop_columns(df, ["b", "nope"])


def test_feature_columns_of_the_feature_table(spark):
    df = spark.createDataFrame([], FEATURE_TABLE_SCHEMA)
    assert feature_columns(df, "sales", ["order_date"]) == FEATURE_COLUMNS
