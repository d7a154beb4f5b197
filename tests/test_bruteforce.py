"""Queries without reference SQL, checked against direct NumPy/pandas computations on the tables."""

import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from salescope.plans import exploration as ex


@pytest.fixture(scope="module")
def lines(sf_small):
    return pq.read_table(os.path.join(sf_small, "order_lines.parquet")).to_pandas()


def test_pearson_and_spearman(spark, sf_small, lines):
    d = lines[["sales", "quantity"]].dropna().astype(float)
    p = ex.pearson_sales_quantity(spark, sf_small).first()
    s = ex.spearman_sales_quantity(spark, sf_small).first()
    assert p.n == s.n == len(d)
    assert p.r == pytest.approx(np.corrcoef(d["sales"], d["quantity"])[0, 1], abs=1e-12)
    ranks = d.rank(method="average")
    assert s.rho == pytest.approx(np.corrcoef(ranks["sales"], ranks["quantity"])[0, 1], abs=1e-12)


@pytest.mark.parametrize("group", ["state", "sub_category"])
def test_levene_and_welch(spark, sf_small, lines, group):
    d = lines[[group, "sales"]].dropna()
    groups = [g["sales"].to_numpy(float) for _, g in d.groupby(group)]
    z = [np.abs(g - np.median(g)) for g in groups]
    N, k = sum(len(g) for g in groups), len(groups)
    zbar = np.concatenate(z).mean()
    w = (N - k) / (k - 1) * sum(len(zi) * (zi.mean() - zbar) ** 2 for zi in z) / sum(((zi - zi.mean()) ** 2).sum() for zi in z)
    lev = (ex.levene_sales_by_state if group == "state" else ex.levene_sales_by_sub_category)(spark, sf_small).first()
    assert (lev.n_groups, lev.n) == (k, N)
    assert lev.w == pytest.approx(w, rel=1e-9)

    kept = [g for g in groups if len(g) >= 2 and g.var(ddof=1) > 0]
    n = np.array([len(g) for g in kept], float)
    m = np.array([g.mean() for g in kept])
    s2 = np.array([g.var(ddof=1) for g in kept])
    wt = n / s2
    mu = (wt * m).sum() / wt.sum()
    kk = len(kept)
    lam = 3 * ((1 - wt / wt.sum()) ** 2 / (n - 1)).sum() / (kk * kk - 1)
    f = ((wt * (m - mu) ** 2).sum() / (kk - 1)) / (1 + 2 * lam * (kk - 2) / 3)
    allv = np.concatenate(kept)
    ssb = (n * (m - allv.mean()) ** 2).sum()
    wel = (ex.welch_anova_sales_by_state if group == "state" else ex.welch_anova_sales_by_sub_category)(spark, sf_small).first()
    assert (wel.n_groups, wel.n_excluded) == (kk, len(groups) - kk)
    assert wel.f == pytest.approx(f, rel=1e-9)
    assert wel.df2 == pytest.approx(1 / lam, rel=1e-9)
    assert wel.effect_size == pytest.approx(ssb / ((allv - allv.mean()) ** 2).sum(), rel=1e-9)
    assert 0.0 <= wel.p_value <= 1.0 and 0.0 <= lev.p_value <= 1.0


def test_kde_against_direct_sum(spark, sf_small, lines):
    got = ex.sales_kde_by_group(spark, sf_small).toPandas()
    v = lines["sales"].dropna().to_numpy(float)
    n_all = len(v)
    q1, q3 = np.quantile(v, [0.25, 0.75])
    wanted = min((v.max() - v.min()) / (math.log2(n_all) + 1), 2 * (q3 - q1) * n_all ** (-1 / 3))
    width = (v.max() - v.min()) / math.ceil((v.max() - v.min()) / wanted)
    for cat, g in lines.dropna(subset=["sales", "sub_category"]).groupby("sub_category"):
        x = g["sales"].to_numpy(float)
        bw = x.std(ddof=1) * len(x) ** -0.2
        grid = x.min() + np.arange(200) * (x.max() - x.min()) / 199
        dens = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / bw) ** 2).sum(axis=1) / (len(x) * bw * math.sqrt(2 * math.pi))
        mine = got[got["sub_category"] == cat].sort_values("point")
        assert mine["x"].to_numpy() == pytest.approx(grid, rel=1e-12)
        assert mine["y"].to_numpy() == pytest.approx(dens * len(x) * width, rel=1e-9)


def test_histogram_bins_cover_every_value(spark, sf_small, lines):
    got = ex.sales_histogram_by_group(spark, sf_small).toPandas()
    per = got[got["grouping"] == "segment"].groupby("bin")["n"].sum()
    v = lines.dropna(subset=["sales", "segment"])["sales"].to_numpy(float)
    edges = np.sort(got[["bin", "bin_lo", "bin_hi"]].drop_duplicates().to_numpy(), axis=0)
    counts, _ = np.histogram(v, bins=np.append(edges[:, 1], edges[-1, 2]))
    assert per.to_numpy().tolist() == counts.tolist()
