"""Packing documents into token sequences of fixed capacity.

The plan is made on the histogram of piece lengths, which has at most one row
per length whatever the size of the corpus.  It fills each gap exactly with
one, two or three available lengths where it can and with the best fit
otherwise.  Executors then place every piece by its number among the pieces
of its length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from barwise.llm.encoder import encoder
from barwise.llm.storage import saved
from barwise.sources.tables import read_table

#: Id that ends every document.
END_ID = 1
#: Pieces numbered in one group, on average.
GROUP = 200_000

_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Encode each text once and cut those longer than ``capacity``: one row per piece."""
    docs.sparkSession.sparkContext.addFile(tokenizer)
    end = END_ID.to_bytes(4, "little")
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = words.encode(text) + end
                for i, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, i, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(encode, _PIECES)


def _exact_fill(left: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that sum to ``gap``; ``left`` counts pieces by length."""
    if left[gap]:
        return (gap,)
    free = left[: gap + 1] > 0
    pairs = np.flatnonzero(free & free[::-1])
    pairs = pairs[pairs * 2 >= gap]
    for a in pairs[::-1]:
        if 2 * a != gap or left[a] > 1:
            return int(a), int(gap - a)
    for a in np.flatnonzero(free)[::-1]:
        if 3 * a < gap:
            break
        rest = gap - a
        both = free[: rest + 1] & free[rest::-1]
        for b in np.flatnonzero(both)[::-1]:
            found = (int(a), int(b), int(rest - b))
            if b <= a and 2 * b >= rest and all(left[k] >= n for k, n in Counter(found).items()):
                return found
    return None


def packing_plan(histogram: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Patterns of lengths and how many sequences use each; every piece of the histogram is in one.

    A pattern starts with the longest piece left and is repeated while its
    lengths last, so the plan has few more patterns than there are lengths.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    plan = []
    while left.any():
        pattern: list[int] = []
        gap = capacity
        while gap:
            fill = _exact_fill(left, gap) if pattern else None
            if fill is None:
                fits = np.flatnonzero(left[: gap + 1])
                if not len(fits):
                    break
                fill = (int(fits[-1]),)
            for length in fill:
                left[length] -= 1
            pattern.extend(fill)
            gap -= sum(fill)
        uses = Counter(pattern)
        more = min(int(left[length]) // n for length, n in uses.items())
        for length, n in uses.items():
            left[length] -= more * n
        plan.append((uses, more + 1))
    return plan


def _places(plan: list[tuple[Counter, int]]) -> np.ndarray:
    """Rows ``length, first number, pieces per sequence, first sequence, offset`` in order of length and number."""
    rows, numbered, sequence = [], Counter(), 0
    for uses, times in plan:
        offset = 0
        for length, n in sorted(uses.items(), reverse=True):
            rows.append((length, numbered[length], n, sequence, offset))
            numbered[length] += n * times
            offset += n * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, a stored table of :func:`token_pieces`."""
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = pieces.sparkSession.sparkContext.broadcast(_places(packing_plan(histogram, capacity)))

    groups = 1 + sum(histogram.values()) // GROUP
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    before = pieces.groupBy("length", "part").count().withColumn("before", F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count"))
    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    numbered = pieces.withColumn("number", F.row_number().over(order)).join(before.drop("count"), ["length", "part"])
    numbered = numbered.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("number") - 1).alias("number"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = places.value
        starts = table[:, 0] * (1 << 48) + table[:, 1]
        for batch in batches:
            length, number = (batch.column(i).to_numpy() for i in (3, 5))
            _, first, each, sequence, offset = table[np.searchsorted(starts, length * (1 << 48) + number, "right") - 1].T
            turn, slot = np.divmod(number - first, each)
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence + turn), pa.array(offset + slot * length)], names=[*batch.schema.names[:5], "sequence_id", "offset"])

    return numbered.mapInArrow(place, f"{_PIECES}, sequence_id bigint, offset bigint")


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as the plan finds.

    Returns a row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``.  Each document ends with ``END_ID``; only longer
    ones than a sequence are cut.  Null and empty texts are that one id.
    Repeated rows are packed each.  An empty table gives an empty result.
    ``tokenizer`` is the path of a vocabulary file, sent to all executors.
    """
    return pack(saved(token_pieces(docs, tokenizer, capacity), "pieces"), capacity)


def run_packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens; the vocabulary lies in the folder ``TOKENIZER_DIR``."""
    return packed_documents(read_table(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
