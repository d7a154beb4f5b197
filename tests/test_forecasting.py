import datetime as dt

import pytest

from salescope.operators.folds import expanding_folds


@pytest.mark.parametrize("n,train_sizes,t", [(42, [6, 12, 18, 24, 30, 36], 6), (74, [14, 24, 34, 44, 54, 64], 10)])
def test_fold_sizes(spark, n, train_sizes, t):
    df = spark.createDataFrame([(dt.date(2000, 1, 1) + dt.timedelta(days=31 * i), float(i)) for i in range(n)], "d date, y double")
    rows = expanding_folds(df, [], "d", 6).collect()
    for f in range(1, 7):
        fold = [r for r in rows if r.fold == f]
        assert sum(r.role == "train" for r in fold) == train_sizes[f - 1]
        assert sum(r.role == "test" for r in fold) == t
        assert max(r.pos for r in fold if r.role == "train") < min(r.pos for r in fold if r.role == "test")


def test_short_series_get_no_folds(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(6)], "d int, y double")
    assert expanding_folds(df, [], "d", 6).count() == 0
