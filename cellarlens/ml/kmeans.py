"""K-means segments on standardised features.

K-means is run with several seeds for each number of clusters, and the run with the lowest inertia is kept.  MLlib
chooses the first centres; after that all runs move their centres in the same passes over the rows, so that the
number of passes is that of the slowest run and not the sum over all.  The
silhouette uses Euclidean distance on a seeded sample of bounded size: the
sample's points and labels are broadcast and every task scores its share of
the sample against them in NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlens.sources.tables import stored


def assemble(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(columns), outputCol="features",
                           handleInvalid="keep").transform(df)


#: Rows that one task handles in each step of a fit.
ROWS_PER_TASK = 50_000
#: Rows whose distances are worked out together.
ROWS_AT_ONCE = 10_000


def in_few_parts(data: DataFrame) -> DataFrame:
    """Deal ``data`` to as many partitions as its rows need, and keep it in memory.

    The fits are thousands of short steps over the same rows.  On small partitions, starting the tasks and
    reporting to the driver would outweigh the work.
    """
    return data.repartition(max(1, -(-data.count() // ROWS_PER_TASK))).cache()


def _sums(block: np.ndarray, runs: dict) -> dict:
    """For each run's centres: the rows nearest to each, as their number and sums, and the rows' squared distances in all."""
    found = {}
    for run, centres in runs.items():
        counts, sums, inertia = np.zeros(len(centres)), np.zeros(centres.shape), 0.0
        for start in range(0, len(block), ROWS_AT_ONCE):
            x = block[start:start + ROWS_AT_ONCE]
            distance = np.stack([((x - centre) ** 2).sum(axis=1) for centre in centres])
            nearest = distance.argmin(axis=0)
            inertia += distance[nearest, np.arange(len(x))].sum()
            counts += np.bincount(nearest, minlength=len(centres))
            sums += np.stack([np.bincount(nearest, values, len(centres)) for values in x.T], axis=1)
        found[run] = (counts, sums, inertia)
    return found


def _added(one: dict, other: dict) -> dict:
    return {run: tuple(a + b for a, b in zip(one[run], other[run])) for run in one}


def best_of(data: DataFrame, columns: Sequence[str], ks: Sequence[int], seeds: Sequence[int], max_iter: int = 300,
            tol: float = 1e-4) -> dict[int, tuple[np.ndarray, float]]:
    """Centres and inertia of the best run for each of ``ks``; ``data`` has the ``columns`` and the vector ``features``."""
    def first_centres(run: tuple[int, int]) -> np.ndarray:
        k, seed = run
        return np.array(KMeans(k=k, seed=seed, maxIter=1, initMode="k-means||", featuresCol="features").fit(data).clusterCenters())

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({"x": [pdf.to_numpy(dtype=float).tobytes()]})

    runs = [(k, seed) for k in ks for seed in seeds]
    with ThreadPoolExecutor(max_workers=8) as pool:
        centres = dict(zip(runs, pool.map(first_centres, runs)))
    width, tasks = len(columns), min(-(-data.count() // ROWS_AT_ONCE), data.sparkSession.sparkContext.defaultParallelism)
    # A pass of all runs is more work for a row than MLlib's steps, so it is dealt to more tasks.
    blocks = data.select(*columns).mapInPandas(pack, "x binary").repartition(max(1, tasks)).rdd.map(
        lambda row: np.frombuffer(row.x).reshape(-1, width)).persist(StorageLevel.MEMORY_AND_DISK)

    def summed(some: dict) -> dict:
        return blocks.map(lambda block: _sums(block, some)).treeReduce(_added)

    moving = dict(centres)
    for _ in range(max_iter - 1):
        if not moving:
            break
        for run, (counts, sums, _) in summed(moving).items():
            # A centre without rows stays where it is.
            moved = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres[run])
            if (((moved - centres[run]) ** 2).sum(axis=1) <= tol ** 2).all():
                del moving[run]
            else:
                moving[run] = moved
            centres[run] = moved
    inertia = {run: float(found[2]) for run, found in summed(centres).items()}
    blocks.unpersist()
    best = {k: min(((k, seed) for seed in seeds), key=inertia.get) for k in ks}
    return {k: (centres[run], inertia[run]) for k, run in best.items()}


def silhouette(assigned: DataFrame, columns: Sequence[str], label: str,
               sample_size: int, seed: int) -> float:
    """Mean Euclidean silhouette over a seeded sample of at most
    ``sample_size`` rows (all rows if fewer)."""
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    # Stored, so that one task picks the sample; collected at once, every task would send that many rows.
    sample = stored(assigned.orderBy(key, *columns).limit(sample_size).select(*columns, label), "silhouette-sample")
    # Bounded by sample_size rows.
    pts = sample.toPandas()
    if pts[label].nunique() < 2:
        return 0.0
    x_all = pts[list(columns)].to_numpy(dtype=float)
    y_all = pts[label].to_numpy()
    spark = assigned.sparkSession
    shared = spark.sparkContext.broadcast((x_all, y_all))
    labels = np.unique(y_all)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        xa, ya = shared.value
        for pdf in batches:
            x = pdf[list(columns)].to_numpy(dtype=float)
            y = pdf[label].to_numpy()
            d = np.sqrt(((x[:, None, :] - xa[None, :, :]) ** 2).sum(axis=2))
            out = np.zeros(len(x))
            for i in range(len(x)):
                own = ya == y[i]
                n_own = own.sum() - 1
                if n_own <= 0:
                    out[i] = 0.0
                    continue
                a = d[i, own].sum() / n_own
                b = min(d[i, ya == c].mean() for c in labels if c != y[i])
                out[i] = (b - a) / max(a, b) if max(a, b) > 0 else 0.0
            yield pd.DataFrame({"s": out})

    scored = sample.repartition(max(1, min(8, len(pts) // 200 + 1))).mapInPandas(run, "s double")
    return float(scored.agg(F.avg("s")).first()[0])


def by_coordinate(centres: np.ndarray, coordinate: int) -> np.ndarray:
    """The centres in the order of one coordinate."""
    return centres[np.argsort(centres[:, coordinate], kind="stable")]


def assign(centres: np.ndarray, df: DataFrame, columns: Sequence[str], output: str = "cluster") -> DataFrame:
    """Add the number of the nearest centre, counted from 0."""
    distances = [sum(((F.col(c) - F.lit(float(x))) ** 2 for c, x in zip(columns, centre)), F.lit(0.0)) for centre in centres]
    df = df.withColumn("_distances", F.array(*distances))
    nearest = F.array_position("_distances", F.array_min("_distances")) - 1
    return df.withColumn(output, nearest.cast("int")).drop("_distances")
