"""Short codes for embeddings: each vector is cut into parts, each part named by its nearest codebook entry.

The codebooks are trained on all vectors.  Finding the nearest entry of a part
costs few exact distances: its distances to some fixed pivots are computed
once and stored, and in every round the distances between pivots and entries
give a lower bound for each entry by the triangle inequality.  Entries are
tried in the order of these bounds, and those whose bound exceeds the best
distance found are never evaluated.

Components are whole numbers, so results do not depend on the order of sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.llm.storage import saved
from barwise.llm.vectors import packed, unpacked, usable, whole_numbers
from barwise.sources.tables import read_table

#: Components are multiplied by this and rounded down.
SCALE = 1024
#: Fixed points per part whose distances bound all others.
PIVOTS = 8
#: Entries evaluated together.
GROUP = 16
#: Parts handled at a time, so that their bounds stay in the processor's cache.
ROWS = 512
#: Distinct labels up to which their totals are broadcast (some 50 MB).
BROADCAST_LABELS = 1_000_000


def choose_pivots(entries: np.ndarray, count: int) -> np.ndarray:
    """Entries far from each other: each next one has the greatest distance to those before."""
    chosen, away = [0], np.full(len(entries), np.inf)
    while len(chosen) < min(count, len(entries)):
        away = np.minimum(away, ((entries - entries[chosen[-1]]).astype(np.float64) ** 2).sum(axis=1))
        chosen.append(int(away.argmax()))
    return entries[chosen]


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Euclidean distances of all rows to all points, as 32-bit floats."""
    return np.stack([np.sqrt(((rows - p).astype(np.float64) ** 2).sum(axis=1)) for p in points], axis=1).astype(np.float32)


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, from_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and exact squared distance of each part's nearest entry; ties go to the lower index.

    Every part first tries the entry with its lowest bound.  The others are
    tried in groups of entries that lie near the same pivot, each group only
    for the parts that it may hold a nearer or equally near entry for.
    """
    found, errors = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    # Doubles are exact, and faster, as long as squared distances stay below 2**53.
    small = max(np.abs(parts).max(initial=0), np.abs(entries).max()) ** 2 * 4 * parts.shape[1] < 1 << 53
    kind = np.float64 if small else np.int64
    parts, entries = parts.astype(kind), entries.astype(kind)
    near = np.lexsort((from_pivots.min(axis=1), from_pivots.argmin(axis=1)))
    groups = [np.sort(group) for group in np.array_split(near, -(-len(entries) // GROUP))]
    squares = (entries**2).sum(axis=1)
    for at in range(0, len(parts), ROWS):
        x, known = parts[at : at + ROWS], to_pivots[at : at + ROWS]
        bounds = np.zeros((len(entries), len(x)), np.float32)
        gap = np.empty_like(bounds)
        for p in range(known.shape[1]):
            np.subtract(from_pivots[:, p, None], known[None, :, p], out=gap)
            np.maximum(bounds, np.abs(gap, out=gap), out=bounds)
        bounds -= np.float32(1e-6) * (known.max() + from_pivots.max())  # for the rounding of 32-bit distances
        nearest = bounds.argmin(axis=0)
        best = ((x - entries[nearest]) ** 2).sum(axis=1)
        own = (x**2).sum(axis=1)
        lowest = [bounds[group].min(axis=0) for group in groups]
        for i in np.argsort([low.mean() for low in lowest]):
            rows = np.flatnonzero(lowest[i] <= np.sqrt(best.astype(np.float64)) * (1 + 1e-6))
            exact = squares[groups[i], None] + own[rows] - 2 * (entries[groups[i]] @ x[rows].T)
            entry, distance = groups[i][exact.argmin(axis=0)], exact.min(axis=0)
            better = (distance < best[rows]) | ((distance == best[rows]) & (entry < nearest[rows]))
            best[rows[better]], nearest[rows[better]] = distance[better], entry[better]
        found[at : at + ROWS], errors[at : at + ROWS] = nearest, best
    return found, errors


def _assigned(batch: pa.RecordBatch, books: np.ndarray, pivots: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Parts, nearest entries and errors of a batch, by part position."""
    count, _, width = books.shape
    parts = unpacked(batch.column("parts"), np.int32, count, width)
    known = unpacked(batch.column("to_pivots"), np.float32, count, len(pivots[0]))
    for i in range(count):
        yield parts[:, i], *nearest_entries(parts[:, i], known[:, i], books[i], distances(books[i], pivots[i]))


def _next_books(prepared: DataFrame, books: np.ndarray, pivots: list[np.ndarray]) -> np.ndarray:
    """Codebooks after one round: every entry becomes the mean of its parts, rounded down."""
    count, size, width = books.shape
    sums = [f"s{i}" for i in range(width)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, members = np.zeros((count, size, width), np.int64), np.zeros((count, size), np.int64)
        for batch in batches:
            for i, (parts, entry, _) in enumerate(_assigned(batch, books, pivots)):
                order = np.argsort(entry, kind="stable")
                used, starts = np.unique(entry[order], return_index=True)
                if len(used):
                    total[i, used] += np.add.reduceat(parts[order].astype(np.int64), starts, axis=0)
                members[i] += np.bincount(entry, minlength=size)
        part, entry = np.nonzero(members)
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (part, entry, members[part, entry], *total[part, entry].T)], names=["part", "entry", "n", *sums])

    partial = prepared.select("parts", "to_pivots").mapInArrow(add_up, ", ".join(f"{c} bigint" for c in ["part", "entry", "n", *sums]))
    found = partial.groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in ["n", *sums]]).toPandas().to_numpy(np.int64)
    after = books.copy()
    after[found[:, 0], found[:, 1]] = found[:, 3:] // found[:, 2:3]
    return after


def vector_codes(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """Code every vector of ``vectors`` (``vec_id``, ``embedding``, ``label``; other columns are ignored).

    The codebooks start as the parts of the ``entries`` (at most 256) vectors
    with the smallest ids and are trained for ``rounds`` rounds on all
    vectors.  Returns ``vec_id``, ``code`` (two hex digits per part),
    ``error`` (squared distance between the vector and its code),
    ``label_error`` (errors summed over equal labels, nulls together) and
    ``codebooks_sha256``, which names the codebooks.

    Rows without a vector, with null, non-finite or huge components, and with
    another number of components than the first vector get no code.  Repeated
    rows count as often as they occur.  A length that ``parts`` does not divide
    is filled up with zeros.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    kept = vectors.select("vec_id", "label", "embedding").where(usable("embedding", SCALE) & (F.size("embedding") > 0))
    start = kept.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(entries).toArrow().column("embedding").combine_chunks()
    length = len(start[0]) if len(start) else parts
    kept = kept.where(F.size("embedding") == length)
    width = -(-length // parts)

    def cut(column: pa.Array) -> np.ndarray:
        rows = whole_numbers(column, SCALE)
        return np.pad(rows, ((0, 0), (0, parts * width - length))).reshape(len(rows), parts, width)

    same = start.filter(pa.array([len(v) == length for v in start], pa.bool_()))
    if not len(same):
        same = pa.array([[0.0] * length])  # never used: there are no vectors
    books = cut(same).transpose(1, 0, 2)
    pivots = [choose_pivots(book, PIVOTS) for book in books]

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = cut(batch.column("embedding"))
            known = np.stack([distances(rows[:, i], pivots[i]) for i in range(parts)], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], packed(rows.astype(np.int32)), packed(known)], names=["vec_id", "label", "parts", "to_pivots"])

    own = [vectors.schema["vec_id"], vectors.schema["label"]]
    prepared = saved(kept.mapInArrow(prepare, T.StructType([*own, T.StructField("parts", T.BinaryType()), T.StructField("to_pivots", T.BinaryType())])), "vector-parts")
    for _ in range(rounds):
        books = _next_books(prepared, books, pivots)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, found, errors = zip(*_assigned(batch, books, pivots), strict=True)
            codes = [row.tobytes().hex() for row in np.stack(found, axis=1).astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(codes, pa.string()), pa.array(np.sum(errors, axis=0))], names=["vec_id", "label", "code", "error"])

    coded = saved(prepared.mapInArrow(encode, T.StructType([*own, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])), "vector-codes")
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    few = totals.count() <= BROADCAST_LABELS
    name = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    joined = coded.join(F.broadcast(totals) if few else totals, F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(name).alias("codebooks_sha256"))


def run_vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of all ``embeddings``: four parts, 256 entries each, four rounds."""
    return vector_codes(read_table(spark, base_dir, "embeddings"))
