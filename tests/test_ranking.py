import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cellarlens.functions import ranking as R
from cellarlens.functions.columns import count_bins

KNOWN = [10, 20, 20, 20, 30, 40, 50, 100]


@pytest.fixture(scope="module")
def known(spark):
    return spark.createDataFrame([(float(v),) for v in KNOWN], "x double")


def test_known_quantiles(known):
    got = {r["p"]: r["value"] for r in R.exact_quantiles(known, ["x"], [0.25, 0.5, 0.75, 0.99]).collect()}
    assert got[0.25] == 20 and got[0.5] == 25 and got[0.75] == 42.5
    assert abs(got[0.99] - 96.5) < 1e-9


def test_known_percentile_ranks(known):
    got = sorted(r["pr"] for r in R.percentile_ranks(known, {"pr": "x"}).collect())
    assert got == [0.125, 0.375, 0.375, 0.375, 0.625, 0.75, 0.875, 1.0]


def test_quartile_bins_leave_duplicate_edge_bin_empty(known):
    thr = R.quantile_row(known, {"e1": ("x", 0.25), "e2": ("x", 0.5), "e3": ("x", 0.75)})
    out = R.attach_row(known, thr).select("x", count_bins(["e1", "e2", "e3"], "x").alias("b"))
    got = [r["b"] for r in out.orderBy("x").collect()]
    assert got == [0, 0, 0, 0, 2, 2, 3, 3]


@pytest.mark.parametrize("parts, gathered", [(1, 4096), (3, 100), (8, 1)])
def test_quantiles_match_numpy_with_hot_value_and_nulls(spark, parts, gathered):
    rng = np.random.default_rng(7)
    vals = rng.integers(-50, 50, 3000).astype(float)
    vals[:1000] = 3.0  # one value holding a third of the rows
    groups = rng.integers(0, 3, 3000)
    pdf = pd.DataFrame({"x": vals, "g": groups})
    pdf.loc[::97, "x"] = None
    df = spark.createDataFrame(pdf).repartition(parts)
    probs = [0.0, 0.01, 1 / 3, 0.5, 2 / 3, 0.99, 1.0]
    q = R.exact_quantiles(df, ["x"], probs, by=["g"], gathered=gathered).toPandas()
    assert len(q) == 3 * len(probs)
    for _, r in q.iterrows():
        v = pdf.loc[pdf.g == r.g, "x"].dropna().to_numpy()
        assert abs(np.quantile(v, r.p) - r.value) < 1e-9


def test_quantiles_of_many_different_values_shuffle_few(spark):
    # Values over many magnitudes, so that evenly wide ranges would not split them; one group is null.
    df = spark.range(200_000).select(F.exp(F.rand(4) * 200 - 100).alias("x"), F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("g"))
    probs = [0.001, 0.5, 0.99]
    got = {(r.g, r.p): r.value for r in R.exact_quantiles(df, ["x"], probs, by=["g"], gathered=500).collect()}
    pdf = df.toPandas()
    want = {(None if np.isnan(g) else g, p): np.quantile(part.x, p) for g, part in pdf.groupby("g", dropna=False) for p in probs}
    assert got.keys() == want.keys() and all(np.isclose(got[k], want[k], rtol=1e-12, atol=0) for k in want)
    assert R.exact_quantiles(df.limit(0), ["x"], probs).count() == 0


def test_percentile_ranks_match_pandas(spark):
    rng = np.random.default_rng(3)
    vals = rng.integers(0, 40, 2000).astype(float)
    pdf = pd.DataFrame({"x": vals})
    pdf.loc[::50, "x"] = None
    got = R.percentile_ranks(spark.createDataFrame(pdf), {"pr": "x"}, partitions=5).toPandas()
    want = pdf.assign(pr=pdf.x.rank(pct=True)).dropna().groupby("x").pr.first()
    nonnull = got.dropna(subset=["x"])
    assert np.allclose(nonnull.pr.to_numpy(), want.loc[nonnull.x].to_numpy())
    assert got.pr.isna().sum() == pdf.x.isna().sum()


def test_positions_are_a_permutation_in_order(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"x": rng.integers(0, 20, 1500).astype(float),
                        "k": np.arange(1500), "g": rng.integers(0, 2, 1500)})
    df = spark.createDataFrame(pdf).repartition(4)
    out = R.ordered_positions(df, [F.col("x").desc(), F.col("k").asc()], by=["g"]).toPandas()
    for g, part in out.groupby("g"):
        assert sorted(part.position) == list(range(1, len(part) + 1))
        s = part.sort_values("position")
        assert (np.diff(s.x.to_numpy()) <= 0).all()


def test_positions_of_wide_tables_are_complete(spark, tmp_path):
    n = 300_000
    wide = spark.range(n).select(F.xxhash64("id").alias("key"), F.col("id").alias("other"))
    placed = R.ordered_positions(wide, [F.col("key").asc()])
    placed.write.parquet(str(tmp_path / "placed"))
    got = spark.read.parquet(str(tmp_path / "placed")).agg(
        F.count_distinct("position"), F.min("position"), F.max("position"), F.count_distinct("other")).first()
    assert tuple(got) == (n, 1, n, n)
