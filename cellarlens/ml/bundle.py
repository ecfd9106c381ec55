"""Stored results: model bundles and derived tables that later jobs reuse.

A bundle folder holds model folders plus small Parquet
tables (feature order, class names, quartile edges, turnover cap, scaler,
thresholds, forest nodes, held-out sets).  A result is kept under the input,
the settings and the version it was made with; when any of them changes, the
next job makes a new one.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlens.config import shared_dir
from cellarlens.ml.boost import BoostedTrees
from cellarlens.ml.forest import GrownForest

Model = PipelineModel | GrownForest | BoostedTrees
#: Raise this when changed code gives other results for the same input and settings.
VERSION = 5
_DONE = "_DONE_"


def fingerprint(df: DataFrame) -> str:
    """Order-independent content hash of a DataFrame (count + hash sum)."""
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)"))
                 .alias("h")).first()
    return f"{row['n']}-{abs(int(row['h'] or 0)) % (1 << 62):x}"


def published(spark: SparkSession, kind: str, source: str, settings: object,
              write: Callable[[str], None]) -> str:
    """Folder of the stored result ``kind``; ``write(folder)`` makes it if there is none.

    ``source`` identifies the input, and ``settings`` is all else that decides
    the result.  Each writer fills its own folder and publishes it with a
    marker file once it is complete, so jobs that run at the same time neither
    read half a result nor overwrite each other's.
    """
    about = hashlib.sha256(repr((VERSION, settings)).encode()).hexdigest()[:16]
    root = shared_dir(spark, "cellarlens", "results", f"{kind}-{source}-{about}")
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path_of(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path_of(root)):
        names = [status.getPath().getName() for status in fs.listStatus(path_of(root))]
        done = [name for name in names if name.startswith(_DONE)]
        if done:
            return f"{root}/{min(done)[len(_DONE):]}"
    own = uuid.uuid4().hex
    write(f"{root}/{own}")
    fs.create(path_of(f"{root}/{_DONE}{own}"), True).close()
    return f"{root}/{own}"


def trained_model(spark: SparkSession, kind: str, rows: DataFrame, settings: object,
                  fit: Callable[[], Model]) -> str:
    """Folder of a bundle with one ``model``; ``fit()`` trains it if there is none."""
    return published(spark, kind, fingerprint(rows), settings,
                     lambda folder: save_model(fit(), folder, "model"))


def save_model(model: Model, folder: str, name: str) -> None:
    if isinstance(model, (GrownForest, BoostedTrees)):
        model.save(f"{folder}/{name}")
    else:
        model.write().overwrite().save(f"{folder}/{name}")


def load_model(folder: str, name: str) -> Model:
    spark = SparkSession.active()
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for table, kind in (("trees", GrownForest), ("boosted", BoostedTrees)):
        path = path_of(f"{folder}/{name}/{table}")
        if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return kind.load(spark, f"{folder}/{name}")
    return PipelineModel.load(f"{folder}/{name}")


def save_table(df: DataFrame, folder: str, name: str) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/{name}")


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}")


def save_list(spark: SparkSession, values: list[str], folder: str, name: str) -> None:
    save_table(spark.createDataFrame([(i, v) for i, v in enumerate(values)],
                                     "position int, value string"), folder, name)


def load_list(spark: SparkSession, folder: str, name: str) -> list[str]:
    # A short list of names (features or classes): bounded by the model's width.
    return [r["value"] for r in load_table(spark, folder, name).orderBy("position").collect()]
