"""Supervised subword embeddings that tell good documents from bad ones.

A document is the average of learned vectors of its hashed word, word-pair and character n-grams; a
softmax layer on that average gives the class.  Training is stochastic gradient descent in numpy on a
bounded sample of labelled documents.  For scoring, the two layers fold into one number per hashed
n-gram, so that a text costs one table lookup for each n-gram.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlens.llm.words import mix, text_slices, word_hashes

BUCKET_BITS = 18
DIMENSIONS = 8
CHARACTER_NGRAMS = (3, 5)


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram occurrence and the text it belongs to.

    Texts come in order within each kind of n-gram.
    """
    lengths, shift = np.diff(offsets), np.uint64(64 - BUCKET_BITS)
    texts = np.arange(len(lengths))
    buckets, owners = [], []
    words, counts = word_hashes(data, offsets, lower=False)
    owner = np.repeat(texts, counts)
    buckets.append(words >> shift)
    owners.append(owner)
    if len(words) > 1:
        same = owner[1:] == owner[:-1]
        buckets.append(mix(words[:-1] * np.uint64(3) + words[1:])[same] >> shift)
        owners.append(owner[1:][same])
    owner = np.repeat(texts, lengths)
    wide = data.astype(np.uint64)
    for n in CHARACTER_NGRAMS:
        if len(data) >= n:
            gram = np.full(len(data) - n + 1, n, np.uint64)
            for k in range(n):
                gram <<= np.uint64(8)
                gram |= wide[k:len(data) - n + 1 + k]
            same = owner[n - 1:] == owner[:len(data) - n + 1]
            buckets.append((gram * np.uint64(0x9E3779B97F4A7C15) >> shift)[same])
            owners.append(owner[n - 1:][same])
    return np.concatenate(buckets).astype(np.int64), np.concatenate(owners)


class QualityModel:
    """Log-odds per hashed n-gram, and the bias of a document without any."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of class 1 for every text."""
        logits = []
        for first, after, data, offsets in text_slices(column):
            buckets, owners = _ngrams(data, offsets)
            total = np.bincount(owners, self.weights[buckets], after - first)
            logits.append(total / np.maximum(1, np.bincount(owners, minlength=after - first)))
        return 1 / (1 + np.exp(-(np.concatenate(logits) + self.bias))) if logits else np.empty(0)


def fit(texts: pa.Array, classes: np.ndarray, share_good: float, epochs: int = 8, rate: float = 4.0,
        seed: int = 3) -> QualityModel:
    """Train on the given texts; ``share_good`` is class 1's share outside the sample."""
    examples = []
    for first, after, data, offsets in text_slices(texts):
        buckets, owners = _ngrams(data, offsets)
        order = np.argsort(owners, kind="stable")
        cuts = np.searchsorted(owners[order], np.arange(after - first + 1))
        for i in range(after - first):
            seen, counts = np.unique(buckets[order[cuts[i]:cuts[i + 1]]], return_counts=True)
            if len(seen):
                examples.append((seen.astype(np.int32), (counts / counts.sum()).astype(np.float32), classes[first + i]))
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    output, offset = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    steps, done = epochs * len(examples), 0
    for _ in range(epochs):
        for k in random.permutation(len(examples)):
            seen, share, truth = examples[k]
            step = rate * (1 - done / steps)
            average = share @ vectors[seen]
            logits = average @ output + offset
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[truth] -= 1
            back = output @ error
            output -= step * 0.1 * np.outer(average, error)
            offset -= step * 0.01 * error
            vectors[seen] -= np.outer(step * share / np.sqrt(share @ share), back)
            done += 1
    in_sample = np.clip(np.mean([truth for *_, truth in examples]) if examples else share_good, 1e-3, 1 - 1e-3)
    outside = min(max(share_good, 1e-3), 1 - 1e-3)
    prior = np.log(outside / (1 - outside)) - np.log(in_sample / (1 - in_sample))
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float64), float(offset[1] - offset[0] + prior))


def train_quality_model(documents: DataFrame, labels: DataFrame, per_class: int = 1500) -> QualityModel:
    """Fit a model on ``labels`` (``doc_id``, ``quality`` 0 or 1) joined to ``documents``.

    At most ``per_class`` labelled documents of each class are read, those with the smallest hash of their
    id, so reruns agree; other labels only count towards the classes' shares.  Rows with a null id or
    quality are left out, and of several labels of one document the smallest holds.  Without any labelled
    document every score is 0.5.
    """
    labels = (labels.where("doc_id is not null and quality in (0, 1)")
              .groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality")))
    counts = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    picked = [labels.where(F.col("quality") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
              for k in (0, 1)]
    # At most 2 * per_class rows of two numbers.
    sample = (documents.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
              .dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id").combine_chunks())
    if not sample.num_rows:
        return QualityModel(np.zeros(1 << BUCKET_BITS), 0.0)
    return fit(sample["text"].chunk(0), sample["quality"].to_numpy().astype(int),
               counts.get(1, 0) / max(1, sum(counts.values())))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (probability of class 1) and ``predicted`` (1 from 0.5 on) to every row.

    Every text is read whole.  Null and empty texts get the score of a text without n-grams.  Columns of
    these two names are replaced; others stay as they are.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # 2 MB, whatever the corpus

    def probability(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts), pa.float64())

    # Marked nondeterministic, so that a later filter on the score does not compute it twice.
    score = F.arrow_udf(probability, "double").asNondeterministic()
    return (documents.withColumn("score", score(F.col("text")))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
