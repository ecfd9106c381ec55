"""SentencePiece ids of whole texts, from a table of distinct marked words.

SentencePiece writes white space as the marker ``▁``.  Where no piece of a model has a marker after another
character, no merge crosses from one marked word (markers and what follows them) into the next, so a word has the
same ids in every text.  Each task turns its texts into lists of word numbers, segments each distinct word
once, and joins the ids back by position.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

_WORD = re.compile("▁+[^▁]*")
_CROSSING = re.compile("[^▁]▁")


@lru_cache(maxsize=2)
def processor(path: str) -> SentencePieceProcessor:
    """One processor per worker process and model file."""
    return SentencePieceProcessor(model_file=path)


def _check_model(path: str) -> None:
    model = processor(path)
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    if model.normalize("a") != "▁a" or any(map(_CROSSING.search, pieces)):
        raise ValueError("the pieces of this model cross the markers of white space")


class WordTable:
    """The distinct marked words that a task has met so far, and the ids of each."""

    def __init__(self, model: SentencePieceProcessor):
        self._model = model
        self._numbers = defaultdict(count().__next__)
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __len__(self) -> int:
        return len(self._numbers)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The ids of each text; words that are new to the table are segmented and added."""
        places, ends = [], [0]
        for text in texts:
            places += map(self._numbers.__getitem__, _WORD.findall(self._model.normalize(text)))
            ends.append(len(places))
        # The model puts a marker before each text but an empty one, so a word goes without its first one.
        new = [word[1:] for word in islice(self._numbers, len(self._ids), None)]
        if new:
            marker = [self._model.piece_to_id("▁")]
            ids = [own or marker for own in self._model.encode(new, num_threads=1)]
            self._ids = pa.concat_arrays([self._ids, pa.array(ids, self._ids.type)])
        found = self._ids.take(pa.array(places, pa.int32()))
        starts = found.offsets.to_numpy()[np.array(ends)]
        return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), found.values)


def encode_pieces(documents: DataFrame, model: str, block: int = 1 << 21, words: int = 1 << 19) -> DataFrame:
    """Encode every whole ``text`` as the model at path ``model`` does, without begin or end ids.

    Returns ``doc_id`` (long) and ``ids`` (array of int), one row per row of ``documents``; null and empty texts
    have no ids, and other columns are left out.  About ``block`` characters are handled at once; a longer text is a
    block of its own.  A table of more than ``words`` words is given up for a new one after a block, so that a
    task's memory stays bounded.  Raises ValueError for a model whose pieces cross the markers.
    """
    _check_model(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(processor(model))
        for batch in batches:
            first, size, texts = 0, 0, []
            for row, text in enumerate(batch["text"], 1):
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= block or row == batch.num_rows:
                    yield pa.record_batch({"doc_id": batch["doc_id"][first:row], "ids": table.encode(texts)})
                    first, size, texts = row, 0, []
                    if len(table) > words:
                        table = WordTable(processor(model))

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Add the ``text`` that the ``ids`` of each row stand for; null ids give an empty one."""
    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        decoder = processor(model)
        return pa.array([decoder.decode(ids.values.to_pylist()) if ids.is_valid else "" for ids in column], pa.string())

    return encoded.withColumn("text", decode("ids"))
