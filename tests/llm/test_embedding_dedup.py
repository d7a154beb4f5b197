import numpy as np
import pytest
from pyspark.sql import functions as F

from salescope.llm import embedding_dedup as dedup


def brute_force(rows, dims, cosine):
    ok = [v is not None and len(v) == dims and label is not None and None not in v and np.isfinite(np.array(v, float)).all() and any(v) for _, v, label in rows]
    units = np.array([np.array(v, float) / np.linalg.norm(v) if good else np.zeros(dims) for (_, v, _), good in zip(rows, ok, strict=True)])
    labels = np.array([label if good else -i - 1 for i, ((_, _, label), good) in enumerate(zip(rows, ok, strict=True))])
    linked = (units @ units.T >= cosine) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    ids = np.array([i for i, _, _ in rows])
    root = ids.copy()
    while True:
        new = np.minimum(root, np.where(linked, root, ids.max()).min(axis=1))
        if (new == root).all():
            return {(int(i), int(n), int(r), bool(i == r)) for i, n, r in zip(ids, linked.sum(axis=1), root, strict=True)}
        root = new


@pytest.mark.parametrize("block", [16, 2048])
def test_links_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(dedup, "BLOCK", block)
    rng = np.random.default_rng(block)
    centres = rng.normal(size=(30, 24))
    made = []
    for i in range(900):
        near = centres[rng.integers(30)]
        made.append((near + rng.normal(size=24) * rng.choice([0.0, 0.1, 0.25, 1.0])) * rng.uniform(0.1, 9))
    rows = [(i * 7 % 1009, v.tolist(), int(rng.integers(3) ** 2 // 2)) for i, v in enumerate(made)]
    rows += [(2000 + i, rows[5][1], rows[5][2]) for i in range(40)] + [(2050, [x * 3 for x in rows[5][1]], rows[5][2])]
    rows += [(3000, None, 1), (3001, [0.0] * 24, 1), (3002, [float("nan")] * 24, 1), (3003, [1.0] * 24, None), (3004, [1.0] * 24, 1), (3005, [1.0] * 5, 1), (3006, [1.0] * 23 + [None], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("key", F.lit("x")).repartition(3)
    found = {tuple(r) for r in dedup.near_duplicates(table).collect()}
    assert found == brute_force(rows, 24, 0.93)
    assert sum(r[1] > 0 for r in found) > 300


def test_estimates_are_unbiased_and_bounded():
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(400, 32))
    rows[200:] = rows[:200] + 0.2 * rng.normal(size=(200, 32))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    codes = dedup.Codes(np.linalg.qr(rng.normal(size=(64, 64)))[0][:32], np.zeros((1, 32)))
    bits, factors = codes.encode(rows)
    off = codes.estimate(bits, factors, rows) - rows @ rows.T
    assert abs(off.mean()) < 0.005
    true = rows @ rows.T
    high = true >= 0.93
    assert (off[high] >= -np.broadcast_to(codes.slack(factors, 0.93)[:, None], off.shape)[high]).all()


def test_empty_table_and_no_usable_vector(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert dedup.near_duplicates(spark.createDataFrame([], schema)).isEmpty()
    found = dedup.near_duplicates(spark.createDataFrame([(1, None, 1), (2, [0.0], 1)], schema)).collect()
    assert sorted(tuple(r) for r in found) == [(1, 0, 1, True), (2, 0, 2, True)]
