"""Corpus jobs over the ``documents``, ``labels`` and ``embeddings`` tables of a folder."""

from __future__ import annotations

import os
import secrets
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlens.config import ship_package
from cellarlens.llm.divergence import audit_sources
from cellarlens.llm.fingerprints import compare_edits
from cellarlens.llm.mixture import mix_sources
from cellarlens.llm.neighbours import near_duplicates
from cellarlens.llm.packing import pack_sequences, tokenized_pieces
from cellarlens.llm.pieces import decode_pieces, encode_pieces
from cellarlens.llm.quality import score_quality, train_quality_model
from cellarlens.llm.repeats import remove_repeats
from cellarlens.llm.similar import similar_documents
from cellarlens.llm.surrogates import replace_entities
from cellarlens.llm.whitening import whiten
from cellarlens.sources.tables import stored

#: Key of the surrogates.  Where the environment names none, each session draws its own, and its replacements differ.
_SURROGATE_KEY = os.environ.get("SURROGATE_KEY") or secrets.token_hex()


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document goes when all repeated 200-byte strings are cut, and a digest of the rest."""
    return remove_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", (F.length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a model that saw the labels of two thirds of the ids.

    The others are marked as held out, to measure the model on them.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = train_quality_model(documents, labels.where(~held_out))
    return score_quality(documents.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document gives to a mix in which the sources weigh 5, 2, 1, repeating."""
    return mix_sources(table(spark, data_dir, "documents").select("doc_id", "text", "source")).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with the same label and a cosine of 0.93 or more."""
    return near_duplicates(table(spark, data_dir, "embeddings"))


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their five-word shingles."""
    return similar_documents(table(spark, data_dir, "documents"))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how well they recognise a text of which half was replaced."""
    return compare_edits(table(spark, data_dir, "documents"))


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data and secrets replaced by surrogates."""
    return replace_entities(table(spark, data_dir, "documents").select("doc_id", "text"), _SURROGATE_KEY)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of the tokenised documents in training sequences of 1024 tokens."""
    return pack_sequences(tokenized_pieces(table(spark, data_dir, "documents"), tokenizer_path()))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = decode_pieces(encode_pieces(table(spark, data_dir, "documents"), model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that each source prefers."""
    return audit_sources(table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings in steps of 1/256, whitened on four components, and their distance from the mean."""
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 256))
    finite = ~F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    vectors = table(spark, data_dir, "embeddings").where(finite).select("vec_id", steps.alias("steps"))
    # Wide decimals, as the squares outgrow 64 bits before their sum has to.
    apart = F.zip_with("steps", "sums", lambda x, s: F.col("n") * x - s)
    squares = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"),
                          lambda total, d: (total + d.cast("decimal(19,0)") * d.cast("decimal(19,0)")).cast("decimal(38,0)"))
    rows = whiten(vectors, "steps").withColumnRenamed("n_distinct", "n").withColumn("deviation", squares.cast("long"))
    return rows.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error")


# Stages of the corpus pipeline: each takes the documents that the stage before has kept.

def _keeping_columns(documents: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``operator`` so that no column that it adds replaces one of ``documents``."""
    names = [c if c in ("doc_id", "text", "source") else f"_column_{i}" for i, c in enumerate(documents.columns)]
    return operator(documents.toDF(*names)).select(names).toDF(*documents.columns)


def keep_good(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects; it learns from all labels.

    Null and empty texts get a score like any other; repeated rows share their fate.
    """
    model = train_quality_model(documents, table(spark, data_dir, "labels"))
    return _keeping_columns(documents, lambda rows: score_quality(rows, model).where("predicted = 1"))


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Of rows that repeat an id one stays; rows without an id are only dropped if they repeat a text.
    """
    ship_package(spark)
    others = similar_documents(documents).where("component_id <> doc_id").select("doc_id").distinct()
    return (documents.join(others, "doc_id", "left_anti").select(documents.columns)
            .withColumn("_text", F.when(F.col("doc_id").isNull(), F.xxhash64("text")))
            .dropDuplicates(["doc_id", "_text"]).drop("_text"))


def replace_private_data(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and secrets by surrogates, and count the characters anew.

    All rows stay; null and empty texts stay as they are.
    """
    ship_package(spark)
    replaced = _keeping_columns(documents, lambda rows: replace_entities(rows, _SURROGATE_KEY))
    if "n_chars" in documents.columns:
        replaced = replaced.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return replaced


def mix_to_weights(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Repeat each document as often as the mix of sources takes it.

    A null source is a source of its own.  Texts without words, null ones included, have no size to count.
    """
    return _keeping_columns(documents, lambda rows: mix_sources(rows).withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))))


def pack_documents(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and place them in training sequences.

    Returns the pieces of the documents with their token ``ids``, which stand at ``offset`` of ``sequence_id``.  A null
    text is empty, and rows that repeat an id are packed each; other columns than ``doc_id`` and ``text`` are ignored.
    """
    ship_package(spark)
    pieces = stored(tokenized_pieces(documents, tokenizer_path(), with_ids=True)
                    .withColumn("_piece", F.monotonically_increasing_id()), "piece-ids")
    # The ids move once, when their places are known.
    return pack_sequences(pieces.drop("ids")).join(pieces.select("_piece", "ids"), "_piece").drop("_piece")
