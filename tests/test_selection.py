"""Choosing models: folds, unseen rows, reports worked out by hand, and the stored winner."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F
from cellarlens.ml.split import with_folds
from cellarlens.plans import risk_jobs


def test_folds_are_balanced_and_ignore_the_order(spark):
    rows = [(i, "Low" if i % 7 < 2 else "High") for i in range(103)] + [(5, "Low"), (5, "Low")]
    df = spark.createDataFrame(rows, "k long, tier string")
    for label in (None, "tier"):
        got = with_folds(df, ["k"], label).collect()
        again = with_folds(df.repartition(7).orderBy(F.desc("k")), ["k"], label).collect()
        assert Counter(map(tuple, got)) == Counter(map(tuple, again)) and len(got) == len(rows)
        sizes = defaultdict(Counter)
        for r in got:
            sizes[r.tier if label else None][r.fold] += 1
        assert all(max(c.values()) - min(c[i] for i in range(5)) <= 1 for c in sizes.values())


def test_flags_of_two_forests_are_compared(spark):
    flags = spark.createDataFrame([(0, 0, 1), (0, 0, 0), (0, 1, 1)], "archived_flag int, current_flag int, RiskFlag_Rule int")
    assert [tuple(r) for r in risk_jobs.compare_flags(flags).collect()] == [(0, 0, 2, 1), (0, 1, 1, 1), (1, 0, 0, 0), (1, 1, 0, 0)]
    # Made-up records in which every tenth lies far from the others.
    far = F.when(F.col("id") % 10 == 0, 50 + F.col("id")).otherwise(F.rand(1)).alias("x")
    rows = spark.range(200).select(*[F.col("id").alias(c) for c in risk_jobs.KEY], far, F.rand(2).alias("y"))
    got = risk_jobs.anomaly_flags(rows, ["x", "y"], 50, 0.1, "flag")
    assert got.columns == [*rows.columns, "flag"] and [r.Brand for r in got.where("flag = 1").orderBy("Brand").collect()] == list(range(0, 200, 10))
