"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation of the principal axes is learnt so that the signs of the rotated coordinates lose as little as
possible; the signs make a 64-bit code.  Vectors that agree in one of the code's pieces are candidates, and the
cosine of the original vectors decides.  The pieces are as long as the recall measured on a sample allows: codes
tell less when all vectors have a direction in common, and then shorter pieces are needed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlens.llm.blocks import block_pairs, spanning_forest
from cellarlens.llm.components import connected_components
from cellarlens.sources.tables import stored

_BITS = 64
#: Bits of a piece, from the least work to the most; in pieces of no bits all vectors agree.
_WIDTHS = (8, 7, 6, 5, 0)
#: Recall that pairs at the threshold must reach on the sample, a little above the 0.9 that is promised.
_RECALL = 0.92
#: Vectors of one table entry that are compared in one task.
BLOCK = 2048


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Vectors of equal size as rows of length 1, in double precision."""
    values = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def learn_codes(vectors: np.ndarray, rounds: int = 50, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection whose signs are balanced codes with a small quantisation error.

    Alternates between the best codes for a rotation and the best rotation for the codes.
    """
    mean = vectors.mean(0)
    _, axes = np.linalg.eigh(np.cov((vectors - mean).T, bias=True).reshape(vectors.shape[1], -1))
    axes = axes[:, ::-1][:, :_BITS]
    projected = (vectors - mean) @ axes
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(rounds):
        codes = np.where(projected @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(codes.T @ projected)
        rotation = (left @ right).T
    return mean, axes @ rotation


def _signs(vectors: np.ndarray, mean: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """The bits of each vector's code; vectors of another size than the learnt ones are cut or filled up."""
    size = min(vectors.shape[1], len(mean))
    signs = (vectors[:, :size] - mean[:size]) @ projection[:size] >= 0
    return np.pad(signs, ((0, 0), (0, _BITS - signs.shape[1])))


def _pieces(signs: np.ndarray, width: int) -> np.ndarray:
    """One byte for each piece of ``width`` bits."""
    if not width:
        return np.zeros((len(signs), 1), np.uint8)
    n = _BITS // width
    return np.packbits(signs[:, :n * width].reshape(-1, n, width), axis=2)[:, :, 0]


def _pairs_at(units: np.ndarray, threshold: float, enough: int = 10_000) -> tuple[np.ndarray, np.ndarray]:
    """Pairs whose cosine is the threshold or little more.

    They are found by brute force.  If there are too few to measure a share, each vector is turned towards another
    one instead until it is that far from itself.
    """
    small, left, right = units.astype(np.float32), [], []
    for first in range(0, len(units), 1000):
        cosines = small[first:first + 1000] @ small[first:].T
        i, j = np.nonzero((cosines >= threshold) & (cosines < threshold + (1 - threshold) / 4))
        left.append(i[i < j] + first)
        right.append(j[i < j] + first)
        if sum(map(len, left)) >= enough:
            break
    left, right = np.concatenate(left), np.concatenate(right)
    if len(left) >= 100:
        return units[left], units[right]
    others = np.roll(units, 1, axis=0)
    across = others - (others * units).sum(1, keepdims=True) * units
    length = np.linalg.norm(across, axis=1)
    turned = length > 1e-6
    across = across[turned] / length[turned, None]
    return units[turned], threshold * units[turned] + np.sqrt(max(0.0, 1 - threshold ** 2)) * across


def piece_width(units: np.ndarray, threshold: float, model: tuple[np.ndarray, np.ndarray]) -> int:
    """The longest pieces with which enough pairs at the threshold become candidates."""
    left, right = (_signs(side, *model) for side in _pairs_at(units, threshold))
    return next((width for width in _WIDTHS
                 if np.mean((_pieces(left, width) == _pieces(right, width)).any(1)) >= _RECALL), 0) if len(left) else 0


def near_duplicates(vectors: DataFrame, threshold: float = 0.93, sample: int = 20_000) -> DataFrame:
    """Link vectors with the same ``label`` whose cosine is ``threshold`` or more.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; other columns are ignored.  Returns per row:
    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (smallest id reachable by links)
    and ``kept`` (whether that is the row's own).  Rows with a null label, and vectors that are null, empty,
    zero or hold a null or non-finite component, link with nothing, nor do vectors of different sizes.
    Equal vectors are compared once and counted as often as they occur.

    The rotation is learnt and the recall measured on at most ``sample`` vectors of the most frequent size; all
    vectors are encoded and searched.  No link below the threshold is given.  Of those at the threshold itself
    90 % or more are found, of closer ones more; if no code allows that, all vectors of a label are compared.
    """
    rows = stored(vectors.select(F.monotonically_increasing_id().alias("row"), "vec_id", "label", "embedding"), "vectors")
    usable = F.col("label").isNotNull() & F.coalesce(
        F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    good = rows.where(usable)
    distinct = stored(good.groupBy("label", "embedding").agg(
        F.min("row").alias("first_row"), F.count("*").alias("copies")), "distinct-vectors")
    sizes = distinct.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    fitted = (distinct.where(F.size("embedding") == sizes["size"]).orderBy(F.xxhash64("first_row"))
              .limit(sample).select("embedding").toArrow().combine_chunks())
    units = unit_vectors(fitted["embedding"].chunk(0))
    model = learn_codes(units)
    width = piece_width(units, threshold, model)
    n_tables = _BITS // width if width else 1

    def encode(batches):
        for batch in batches:
            sizes = np.diff(batch["embedding"].offsets.to_numpy())
            codes = np.zeros((batch.num_rows, n_tables), np.uint8)
            for size in np.unique(sizes):
                same = np.flatnonzero(sizes == size)
                codes[same] = _pieces(_signs(unit_vectors(batch["embedding"].take(pa.array(same))), *model), width)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([c.tobytes() for c in codes], pa.binary())], names=[*batch.schema.names, "code"])

    kind = distinct.schema["label"].dataType.simpleString(), distinct.schema["embedding"].dataType.simpleString()
    coded = distinct.mapInArrow(encode, f"label {kind[0]}, embedding {kind[1]}, first_row long, copies long, code binary")
    tables = (coded.withColumn("size", F.size("embedding"))
              .withColumn("table", F.explode(F.sequence(F.lit(0), F.lit(n_tables - 1))))
              .withColumn("byte", F.substring("code", F.col("table") + 1, F.lit(1))))

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        block, table = rows["block"].to_numpy(), rows["table"][0].as_py()
        low = np.flatnonzero(block == rows["low"][0].as_py())
        high = np.flatnonzero(block == rows["high"][0].as_py())
        ids, copies = rows["first_row"].to_numpy(), rows["copies"].to_numpy()
        units = unit_vectors(rows["embedding"].chunk(0))
        linked = units[low] @ units[high].T >= threshold
        linked &= ids[low][:, None] != ids[high]
        if linked.any():
            codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8).reshape(-1, n_tables)
            for earlier in range(table):  # a pair counts in the first table that holds it
                linked &= codes[low, earlier][:, None] != codes[high, earlier]
        sides = [(low, linked @ copies[high])]
        if rows["low"][0].as_py() != rows["high"][0].as_py():
            sides.append((high, copies[low] @ linked))
        found = [(ids[i], None, n) for side, counts in sides for i, n in zip(side, counts) if n]
        found += [(ids[low[i]], ids[high[j]], None) for i, j in spanning_forest(linked)]
        return pa.table({name: pa.array([f[k] for f in found], pa.int64()) for k, name in enumerate("abn")})

    key = ["label", "size", "table", "byte"]
    links = stored(block_pairs(tables, key, "first_row", BLOCK).groupBy(*key, "low", "high")
                   .applyInArrow(compare, "a long, b long, n long"), "vector-links")
    counts = links.where("b is null").groupBy(F.col("a").alias("first_row")).agg(F.sum("n").alias("others"))
    groups = connected_components(links.where("b is not null").select("a", "b")).withColumnRenamed("node", "first_row")
    members = (good.join(distinct, ["label", "embedding"]).select("row", "vec_id", "first_row", "copies")
               .join(counts, "first_row", "left").join(groups, "first_row", "left")
               .withColumn("component", F.coalesce("component", "first_row")))
    smallest = members.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    found = members.join(smallest, "component").select(
        "row", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), "component_id")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(found, "row", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"))
