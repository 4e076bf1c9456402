"""Hard negatives from embeddings: rows of another label that score almost as well as a positive.

Vectors are cut into halves, and each half belongs to the nearest entry of a
small codebook, so a pair of entries is a cell.  For an anchor, the score of a
half is at most its product with the entry plus the anchor's length times the
radius around that entry.  The sum over both halves bounds every score in a
cell.  A heap visits cells by falling bounds and stops as soon as no later cell
can change a result, so results are exact whatever the codebooks are.

Scores are products of whole numbers.  Anchors are searched in blocks of fixed
size, each against all rows; rows stay where they are and are read in pieces
of fixed size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.llm.storage import new_folder, saved
from barwise.llm.vectors import packed, unpacked, usable, whole_numbers

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Vectors that the codebooks are fitted on, taken by the hash of their ids.
SAMPLE = 4096
#: Entries of each half's codebook.
ENTRIES = 12
#: Anchors searched in one pass over the rows.
BLOCK = 8192
#: Rows that a task holds at a time.
PIECE = 65_536
#: Rows scored together, from as many cells as that takes.
STEP = 4096


@dataclass
class Range:
    """Rows wanted for one anchor: the best ``take`` with a score from ``low`` to ``high``."""

    low: float
    high: float
    take: int
    scores: np.ndarray
    ids: np.ndarray

    @classmethod
    def empty(cls, low: float, high: float, take: int) -> Range:
        return cls(low, high, take, np.empty(0), np.empty(0, np.int64))

    @property
    def least(self) -> float:
        """Score below which nothing can enter any more."""
        return self.scores[-1] if len(self.scores) == self.take else self.low

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        near = np.flatnonzero((scores >= self.least) & (scores <= self.high))
        if len(near):
            scores, ids = np.append(self.scores, scores[near]), np.append(self.ids, ids[near])
            best = np.lexsort((ids, -scores))[: self.take]
            self.scores, self.ids = scores[best], ids[best]


def fit_codebook(points: np.ndarray, entries: int, rounds: int = 8) -> np.ndarray:
    """Centres of groups of points (Lloyd's method from evenly spread points)."""
    points = points.astype(np.float64)
    centres = points[np.linspace(0, len(points) - 1, min(entries, len(points))).astype(int)]
    for _ in range(rounds):
        near = nearest_centre(points, centres)
        for i in np.unique(near):
            centres[i] = points[near == i].mean(axis=0)
    return centres


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def by_falling_sum(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Pairs of positions and the sums of their values, largest first."""
    a, b = np.argsort(-first), np.argsort(-second)
    x, y = first[a].tolist(), second[b].tolist()
    heap = [(-(x[0] + y[0]), 0, 0)]
    while heap:
        total, i, j = heapq.heappop(heap)
        yield a[i], b[j], -total
        if j + 1 < len(y):
            heapq.heappush(heap, (-(x[i] + y[j + 1]), i, j + 1))
        if j == 0 and i + 1 < len(x):
            heapq.heappush(heap, (-(x[i + 1] + y[0]), i + 1, 0))


class Piece:
    """Rows held by a task, sorted by cell."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, cells: np.ndarray, rows: np.ndarray, centres: list[np.ndarray], longest: float) -> None:
        order = np.argsort(cells, kind="stable")
        self.ids, self.labels, cells, rows = ids[order], labels[order], cells[order], rows[order]
        self.size = len(centres[1])
        self.centres, self.radii = centres, []
        half = centres[0].shape[1]
        for part, points, entry in ((0, rows[:, :half], cells // self.size), (1, rows[:, half:], cells % self.size)):
            away = np.full(len(centres[part]), -np.inf)  # an entry without rows bounds nothing
            np.maximum.at(away, entry, np.sqrt(((points - centres[part][entry]) ** 2).sum(axis=1)))
            self.radii.append(away)
        self.starts = np.searchsorted(cells, np.arange(len(centres[0]) * self.size + 1)).tolist()
        # Floats are exact as long as no partial sum leaves their whole numbers.
        bound = longest * float(np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1).max()))
        self.kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64
        self.rows = rows.astype(self.kind)

    def search(self, anchor: np.ndarray, own_id: int, label: object, same: bool, ranges: list[Range]) -> None:
        """Offer every row that can matter to ``ranges``, from cells by falling bounds."""
        half = self.centres[0].shape[1]
        halves = anchor[:half].astype(np.float64), anchor[half:].astype(np.float64)
        # Entries without rows have a bound of minus infinity; 1 covers the rounding of the bounds.
        limits = [c @ a + (np.sqrt(a @ a) + 1e-9) * r for a, c, r in zip(halves, self.centres, self.radii, strict=True)]
        anchor, least = anchor.astype(self.kind), min(r.least for r in ranges)
        places: list[tuple[int, int]] = []
        waiting = 0
        for i, j, bound in by_falling_sum(*limits):
            if bound + 1 < least:
                break
            cell = i * self.size + j
            start, end = self.starts[cell], self.starts[cell + 1]
            if start < end:
                places.append((start, end))
                waiting += end - start
            if waiting >= STEP:
                least = self._score(places, anchor, own_id, label, same, ranges)
                places, waiting = [], 0
        if places:
            self._score(places, anchor, own_id, label, same, ranges)

    def _score(self, places: list[tuple[int, int]], anchor: np.ndarray, own_id: int, label: object, same: bool, ranges: list[Range]) -> float:
        scores = np.concatenate([self.rows[a:b] @ anchor for a, b in places])
        near = np.flatnonzero(scores >= min(r.least for r in ranges))
        rows = np.concatenate([np.arange(a, b) for a, b in places])[near]
        fits = (self.labels[rows] == label) & (self.ids[rows] != own_id) if same else self.labels[rows] != label
        scores, ids = scores[near][fits], self.ids[rows[fits]]
        for wanted in ranges:
            wanted.offer(scores, ids)
        return min(r.least for r in ranges)


def _search_all(index: DataFrame, anchors: pd.DataFrame, same: bool, centres: list[np.ndarray]) -> DataFrame:
    """For every range of every anchor, its best rows in each piece of the index: ``k, id, score``.

    ``anchors`` has ``vec_id, label, vector`` and ``ranges``, a list of ``(k, low, high, take)``.
    """
    vectors = np.stack(anchors["vector"].to_numpy())
    longest = float(np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1).max()))
    block = index.sparkSession.sparkContext.broadcast((vectors, anchors["vec_id"].tolist(), anchors["label"].tolist(), anchors["ranges"].tolist()))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= PIECE:
                yield piece(held)
                held = []
        if any(map(len, held)):
            yield piece(held)

    def piece(held: list[pa.RecordBatch]) -> Piece:
        ids, labels, cells = (np.concatenate([b.column(c).to_numpy(zero_copy_only=False) for b in held]) for c in ("vec_id", "label", "cell"))
        rows = np.concatenate([unpacked(b.column("vector"), np.int32, vectors.shape[1]) for b in held])
        return Piece(ids, labels, cells, rows, centres, longest)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches):
            keys, ids, scores = [], [], []
            for anchor, own_id, label, wanted in zip(*block.value, strict=True):
                ranges = [Range.empty(low, high, take) for _, low, high, take in wanted]
                part.search(anchor, own_id, label, same, ranges)
                for (k, *_), found in zip(wanted, ranges, strict=True):
                    keys += [k] * len(found.ids)
                    ids.append(found.ids)
                    scores.append(found.scores)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(np.concatenate(ids), pa.int64()), pa.array(np.concatenate(scores).astype(np.int64))], names=["k", "id", "score"])

    return index.mapInArrow(search, "k bigint, id bigint, score bigint")


def _best(found: DataFrame, take: int) -> DataFrame:
    """The ``take`` best rows per ``k``, numbered from 1."""
    order = Window.partitionBy("k").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= take)


def _indexed(kept: DataFrame, length: int) -> tuple[DataFrame, list[np.ndarray]]:
    """All rows as whole numbers with their cell, and the codebooks of both halves."""
    half = length // 2
    sample = whole_numbers(kept.select("embedding").orderBy(F.xxhash64("vec_id"), "vec_id", "embedding").limit(SAMPLE).toArrow().column(0).combine_chunks(), SCALE)
    centres = [fit_codebook(sample[:, :half], ENTRIES), fit_codebook(sample[:, half:], ENTRIES)]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = whole_numbers(batch.column("embedding"), SCALE)
            cells = nearest_centre(rows[:, :half], centres[0]) * len(centres[1]) + nearest_centre(rows[:, half:], centres[1])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(cells.astype(np.int32)), packed(rows.astype(np.int32))], names=["vec_id", "label", "cell", "vector"])

    schema = T.StructType([T.StructField("vec_id", T.LongType()), kept.schema["label"], T.StructField("cell", T.IntegerType()), T.StructField("vector", T.BinaryType())])
    return saved(kept.mapInArrow(index, schema), "vector-cells"), centres


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """Mine hard negatives for the rows of ``vectors`` that meet the SQL condition ``is_anchor``.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns
    are ignored.  An anchor's positives are its best-scoring other rows of the
    same label.  For each of them the best rows of other labels follow whose
    score lies between ``least_percent`` % of the positive's and the positive's
    own.  Ties go to the smaller id.  Returns ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``.

    Rows without id, label or vector, with null, non-finite or huge components,
    or with another number of components than the first vector take no part.
    Of rows with equal ids all can be found, but only one is an anchor, and
    none is a positive of another.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    kept = vectors.select(F.col("vec_id").cast("bigint"), "label", "embedding")
    kept = kept.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("embedding", SCALE) & (F.size("embedding") > 0))
    first = kept.select(F.min_by(F.size("embedding"), "vec_id")).first()[0]
    folder = new_folder(spark, "hard-negatives")
    result = T.StructType([T.StructField(c, T.IntegerType() if c == "rank" else T.LongType()) for c in ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")])
    if first is None:
        return spark.createDataFrame([], result)
    index, centres = _indexed(kept.where(F.size("embedding") == first), first)
    anchors = index.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    blocks = -(-anchors.count() * 5 // (BLOCK * 4))  # hashed blocks are not all equally large
    anchors = anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks))))
    spark.createDataFrame([], result).write.parquet(folder)
    for number in range(blocks):
        block = anchors.where(F.col("block") == number).drop("block").toPandas()
        if block.empty:
            continue
        block["vector"] = [np.frombuffer(v, np.int32) for v in block["vector"]]
        block["ranges"] = [[(i, -np.inf, np.inf, positives)] for i in range(len(block))]
        pairs = _best(_search_all(index, block, True, centres), positives).toPandas()
        pairs = pairs[pairs["score"] >= 0].reset_index(drop=True)  # below 0 no score lies in the range
        if pairs.empty:
            continue
        ranges = pairs.assign(n=pairs.index).groupby("k").apply(lambda g: [(n, -(-least_percent * s // 100), s, negatives) for n, s in zip(g["n"], g["score"], strict=True)], include_groups=False)
        found = _best(_search_all(index, block.loc[ranges.index].assign(ranges=ranges), False, centres), negatives)
        known = pd.DataFrame({"n": pairs.index, "anchor_id": block["vec_id"].to_numpy()[pairs["k"]], "positive_id": pairs["id"], "positive_score": pairs["score"]})
        joined = found.join(F.broadcast(spark.createDataFrame(known)), F.col("k") == F.col("n"))
        joined.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")).write.mode("append").parquet(folder)
    return spark.read.schema(result).parquet(folder)
