import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans

from cellarlens.ml import kmeans as K


def test_few_rows_are_clustered_in_one_part(spark):
    data = K.in_few_parts(spark.range(0, 1000, 1, 8))
    assert data.rdd.getNumPartitions() == 1
    assert data.count() == 1000
    data.unpersist()


def test_all_runs_move_their_centres_in_the_same_passes(spark):
    # Made-up points around four places.
    rng = np.random.default_rng(0)
    points = np.repeat([[0, 0], [9, 0], [0, 9], [9, 9]], 100, axis=0) + rng.normal(size=(400, 2))
    data = K.assemble(spark.createDataFrame(pd.DataFrame(points, columns=["a", "b"])), ["a", "b"]).repartition(3).cache()
    found = K.best_of(data, ["a", "b"], [2, 4], [0, 1, 2])
    for k, (centres, inertia) in found.items():
        known = min(KMeans(k=k, seed=seed, maxIter=300, tol=1e-4).fit(data).summary.trainingCost for seed in range(3))
        assert len(centres) == k and abs(inertia - known) < 1e-6 * known
    ordered = K.by_coordinate(found[4][0], 0)
    got = K.assign(ordered, data, ["a", "b"]).toPandas()
    distance = ((got[["a", "b"]].to_numpy()[:, None] - ordered) ** 2).sum(axis=2)
    assert (got.cluster == distance.argmin(axis=1)).all() and (np.diff(ordered[:, 0]) > 0).all()
    data.unpersist()
