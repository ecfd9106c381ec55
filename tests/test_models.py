import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from cellarlens.ml import isolation as ISO
from cellarlens.ml import split as SP


def test_split_sizes_and_partition_independence(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame({"k": np.arange(1003), "label": rng.choice(["High", "Low", "Medium"], 1003)})
    a = SP.split_stratified(SP.split_plain(spark.createDataFrame(pdf), ["k"]), ["k"], "label")
    b = SP.split_stratified(SP.split_plain(spark.createDataFrame(pdf).repartition(7), ["k"]),
                            ["k"], "label")
    pa, pb = a.toPandas().sort_values("k"), b.toPandas().sort_values("k")
    assert (pa.split_plain == "test").sum() == SP.test_count(1003) == 201
    assert (pa.split_strat == "test").sum() == 201
    assert list(pa.split_plain) == list(pb.split_plain)
    assert list(pa.split_strat) == list(pb.split_strat)
    for lbl, g in pa.groupby("label"):
        assert abs((g.split_strat == "test").sum() - 0.2 * len(g)) < 1


def test_isolation_forest_ranks_planted_outliers_first(spark):
    rng = np.random.default_rng(1)
    # Made-up dense cloud with five planted outliers.
    pts = rng.normal(0, 1, (600, 2))
    pts[:5] = [[9, 9], [-9, 8], [10, -9], [-8, -10], [12, 0]]
    df = spark.createDataFrame(pd.DataFrame({"id": np.arange(600), "a": pts[:, 0], "b": pts[:, 1]}))
    nodes, psi = ISO.fit_forest(df, ["a", "b"], ["id"], n_trees=100, max_samples=256, seed=42)
    assert psi == 256
    scored = ISO.score(df, ["a", "b"], nodes, psi).toPandas().sort_values("_iso_s", ascending=False)
    assert set(scored.id.head(5)) == {0, 1, 2, 3, 4}
    assert ((scored._iso_s > 0) & (scored._iso_s <= 1)).all()
