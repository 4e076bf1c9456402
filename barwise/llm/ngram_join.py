"""Similarity join of documents on word shingles, with exact results.

Documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  Candidates come from prefixes of the sets in one global order:
rare shingles first, then frequent ones, by hash within each class.

* Two linked sets that share a rare shingle share one in their short
  prefixes, so rare shingles are indexed singly.
* Sets whose short prefix runs into frequent shingles (copies of a much copied
  text, or texts made of passages that many documents share) extend their
  prefix and index every combination of ``k`` adjacent frequent shingles.  If
  at most ``d`` shingles differ, the first ``k * (d + 1)`` of the union hold
  ``k`` common ones in a row, so no link is lost.

Index entries first meet only the most central set of their entry.  Sets it
links need no pairs among themselves; every other pair is bounded by bit
signatures inside the join and then verified on the whole texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.llm.components import connected_components
from barwise.llm.shingles import shingle_set
from barwise.llm.storage import saved
from barwise.sources.tables import read_table

#: Counters of the frequency sketch; its size does not depend on the data.
CELLS = 1 << 20
#: A shingle above the sketch's noise by this many occurrences is frequent.
FREQUENT = 50
#: Rows of bare identifiers up to which a join side is broadcast (some 50 MB).
BROADCAST_IDS = 1_000_000

_WORDS = 4  # 64-bit words of each signature
_WIDE_WORDS = 64  # of the signature that long sets have besides
_SIGNATURES = [f"{kind}{i}" for kind in ("common", "whole") for i in range(_WORDS)]
_DESCRIBED = "doc_id bigint, text_hash bigint, n_shingles bigint, set_id bigint, rare int, keys array<bigint>, " + ", ".join(f"{c} bigint" for c in _SIGNATURES) + ", wide array<bigint>"


def _most_differing(n: int, percent: int) -> int:
    """Most shingles by which a set of ``n`` and a linked, no smaller one can differ."""
    return (100 - percent) * n // percent


def _combination_size(percent: int) -> int:
    """Largest ``k`` for which ``k * (differing + 1)`` shingles exist in every set that can differ."""
    first = -(-percent // (100 - percent))
    return max(1, min(n // (_most_differing(n, percent) + 1) for n in range(first, 60 * first)))


def _small_bytes(cells: np.ndarray) -> bytes:
    """Counters as compressed bytes; equal places of all numbers lie together, so that small ones take little."""
    return zlib.compress(cells.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _counters(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def shingle_counts(texts: DataFrame, width: int) -> np.ndarray:
    """Occurrences of shingles over all ``texts`` (column ``text``), in ``CELLS`` shared counters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(cells, (shingle_set(text.as_py(), width) % np.uint64(CELLS)).astype(np.int64), 1)
        yield pa.RecordBatch.from_pydict({"cells": [_small_bytes(cells)]}, pa.schema([("cells", pa.binary())]))

    # Counters travel compressed: at the end some of them meet in the driver.
    parts = texts.select("text").mapInArrow(count, "cells binary").rdd.map(lambda row: bytes(row.cells))
    return _counters(parts.treeReduce(lambda a, b: _small_bytes(_counters(a) + _counters(b)), 3)) if parts.getNumPartitions() else np.zeros(CELLS, np.int64)


def _long_set(percent: int) -> int:
    """Shingles above which the short signatures of unrelated sets, some 40 % of their bits apart, rule out no link."""
    return 2 * 64 * _WORDS // 5 * (100 + percent) // (2 * (100 - percent))


def _signature(shingles: np.ndarray, words: int = _WORDS) -> np.ndarray:
    """Parity bits: sets that differ in ``d`` shingles have signatures that differ in at most ``d`` bits."""
    bits = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % (64 * words), minlength=64 * words) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _index_keys(rare: np.ndarray, common: np.ndarray, percent: int, k: int) -> np.ndarray:
    n = len(rare) + len(common)
    differing = _most_differing(n, percent)
    if not differing:  # only equal sets can link
        return np.empty(0, np.int64)
    prefix = (100 - percent) * n // 100 + 1
    singles = (rare[:prefix] >> np.uint64(1)).astype(np.int64)
    if len(rare) >= prefix:
        return singles
    run = common[: max(0, k * (differing + 1) - len(rare))]
    combined = np.zeros(max(0, len(run) - k + 1), np.uint64)
    for i in range(k):
        combined = combined * np.uint64(0x9E3779B97F4A7C15) + run[i : len(run) - k + 1 + i]
        combined ^= combined >> np.uint64(31)
    return np.concatenate([singles, -1 - (combined >> np.uint64(1)).astype(np.int64)])


def describe_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: shingle count, set fingerprint, index keys and signatures."""
    counts = shingle_counts(docs, width)
    noise = counts.mean()
    frequent = np.packbits(counts > noise + max(FREQUENT, 6 * noise**0.5))
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    k, long_set = _combination_size(percent), _long_set(percent)
    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64()), ("rare", pa.int32()), ("keys", pa.list_(pa.int64())), *((c, pa.int64()) for c in _SIGNATURES), ("wide", pa.list_(pa.int64()))])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_frequent = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            rows: list[tuple] = []
            for text in batch.column(2).to_pylist():
                whole = shingle_set(text, width)
                common_part = is_frequent[(whole % np.uint64(CELLS)).astype(np.int64)]
                rare, common = whole[~common_part], whole[common_part]
                wide = _signature(whole, _WIDE_WORDS) if len(whole) > long_set else None
                rows.append((len(whole), _set_id(whole), len(rare), _index_keys(rare, common, percent, k), *_signature(common), *_signature(whole), wide))
            columns = list(zip(*rows, strict=True)) or [[]] * (len(schema) - 2)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *(pa.array(c, f.type) for c, f in zip(columns, list(schema)[2:], strict=True))], schema=schema)

    return docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text"), F.col("text").cast("string")).mapInArrow(describe, _DESCRIBED)


def _set_id(shingles: np.ndarray) -> int | None:
    import xxhash

    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63) if len(shingles) else None


def _close_by_signature(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without those of long sets whose wide signatures rule a link out."""
    wide = sets.where("wide is not null").select("set_id", "n_shingles", "wide").dropDuplicates(["set_id"])
    a, b = wide.alias("x"), wide.alias("y")
    joined = pairs.join(a, F.col("a") == F.col("x.set_id"), "left").join(b, F.col("b") == F.col("y.set_id"), "left")
    difference = F.expr("aggregate(zip_with(x.wide, y.wide, (v, w) -> bit_count(v ^ w)), 0, (total, n) -> total + n)")
    return joined.where(F.coalesce(_may_link("x", "y", difference, percent), F.lit(True))).select("a", "b")


def _verified(pairs: DataFrame, docs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` of set ids whose sets, taken anew from the whole texts, link."""
    pairs = _close_by_signature(pairs, sets, percent).checkpoint()
    ids = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted = sets.select("set_id", "doc_id").join(ids, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct().checkpoint()
    texts = docs.select("doc_id", "text").join(_small(wanted), "doc_id", "left_semi")

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for text in batch.column(0):
                shingles = shingle_set(text.as_py(), width)
                ids.append(_set_id(shingles))
                found.append(shingles.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], names=["set_id", "shingles"])

    loaded = texts.select("text").mapInArrow(load, "set_id bigint, shingles binary").dropDuplicates(["set_id"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    first = loaded.select(F.col("set_id").alias("a"), F.col("shingles").alias("x"))
    second = loaded.select(F.col("set_id").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "x", "y").mapInArrow(compare, "a bigint, b bigint")


def _small(ids: DataFrame) -> DataFrame:
    """``ids``, stored before, marked for broadcast if they have at most ``BROADCAST_IDS`` rows."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _least_difference(a: str, b: str, kind: str) -> F.Column:
    return reduce(lambda x, y: x + y, [F.bit_count(F.col(f"{a}.{kind}{i}").bitwiseXOR(F.col(f"{b}.{kind}{i}"))) for i in range(_WORDS)])


def _may_link(a: str, b: str, difference: F.Column, percent: int) -> F.Column:
    """Whether sets that differ in at least ``difference`` shingles, and by their sizes, can reach the threshold."""
    n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    return (100 * n >= percent * m) & (100 * m >= percent * n) & ((100 + percent) * difference <= (100 - percent) * (n + m))


def _grouped(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component, component_id`` of every row of ``docs``."""
    sets = saved(describe_sets(docs, width, percent), "shingle-sets")
    classes = sets.where("set_id is not null and size(keys) > 0").dropDuplicates(["set_id"])
    entries = classes.select("set_id", "rare", F.explode(F.arrays_zip(F.col("keys").alias("key"), F.expr("concat(array(0L), slice(keys, 1, size(keys) - 1))").alias("before"))).alias("e")).select("set_id", "rare", "e.key", "e.before")
    centrality = F.col("rare").cast("bigint") * (1 << 40) + F.col("set_id").bitwiseAND((1 << 40) - 1)
    # Most keys occur once; one shuffle finds the others and their centres.
    same_key = Window.partitionBy("key")
    met = entries.withColumns({"n": F.count("*").over(same_key), "centre": F.min_by("set_id", centrality).over(same_key)})
    members = saved(met.where("n > 1").drop("rare", "n"), "index-entries")

    features = classes.select("set_id", "n_shingles", "rare", *_SIGNATURES)
    a, b = features.alias("a"), features.alias("b")
    pairs = members.where("set_id <> centre").select("set_id", "centre").distinct()
    pairs = pairs.join(a, F.col("a.set_id") == pairs.set_id).join(b, F.col("b.set_id") == F.col("centre"))
    pairs = pairs.where(_may_link("a", "b", _least_difference("a", "b", "whole"), percent)).select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")).checkpoint()
    links = _verified(pairs, docs, sets, width, percent).checkpoint()

    found = connected_components(links).checkpoint()
    label = lambda name, node: _small(found).select(F.col("node").alias(node), F.col("component").alias(name))
    placed = members.join(label("own", "set_id"), "set_id", "left").join(label("central", "centre"), "centre", "left")
    placed = placed.select("key", "before", "set_id", F.coalesce("own", "set_id").alias("own"), F.coalesce("central", "centre").alias("central"))
    open_keys = placed.where("own <> central").select("key").distinct().checkpoint()
    rows = saved(placed.join(_small(open_keys), "key", "left_semi").join(features, "set_id"), "open-entries")
    a, b = rows.where("own <> central").alias("a"), rows.alias("b")
    least = F.when(F.col("a.key") < 0, F.col("a.rare") + F.col("b.rare") + _least_difference("a", "b", "common")).otherwise(_least_difference("a", "b", "whole"))
    rest = a.join(
        b,
        (F.col("a.key") == F.col("b.key"))
        & (F.col("a.own") != F.col("b.own"))
        & ((F.col("b.own") == F.col("b.central")) | (F.col("a.set_id") < F.col("b.set_id")))
        & ((F.col("a.before") != F.col("b.before")) | (F.col("a.before") == 0))
        & _may_link("a", "b", least, percent),
    ).select(F.least("a.set_id", "b.set_id").alias("a"), F.greatest("a.set_id", "b.set_id").alias("b")).distinct()
    links = links.union(_verified(rest.checkpoint(), docs, sets, width, percent)).checkpoint()

    components = connected_components(links)
    nodes = sets.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).join(components, F.col("set_id") == F.col("node"), "left").select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    least_ids = nodes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    placed = nodes.join(least_ids, "component").select("set_id", "component", "component_id")
    return sets.select("doc_id", "text_hash", "n_shingles", "set_id").join(placed, "set_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id")).drop("set_id")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by links of at least ``percent`` % Jaccard similarity.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id, n_shingles, component_id`` with
    the smallest document id reachable by links.  Words lie between ASCII
    white space, A-Z in lower case.  A text of fewer than ``width`` words is
    one shingle; null, empty and wordless texts have none, link with nothing
    and are their own component.  Repeated rows and ids each keep their row.
    Shingles and sets are compared by 64-bit hashes.
    """
    return _grouped(docs, width, percent).select("doc_id", "n_shingles", "component_id")


def one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of linked documents: that with the smallest id.

    Texts without shingles form no groups; only repeats of such a row go.
    Columns are as given.
    """
    groups = _grouped(docs, width, percent)
    group = F.coalesce("component", F.xxhash64("doc_id", "text_hash"))
    kept = groups.groupBy(group.alias("component")).agg(F.min(F.struct("doc_id", "text_hash")).alias("k"))
    # Join and removal of repeats share these keys, none of them null, so that whole texts are shuffled once.
    own = {"_id": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)), "_no_id": F.col("doc_id").isNull(), "_hash": F.xxhash64("text")}
    kept = kept.select("k.doc_id", "k.text_hash").select(own["_id"].alias("_id"), own["_no_id"].alias("_no_id"), F.col("text_hash").alias("_hash")).distinct()
    return docs.withColumns(own).join(kept, list(own), "left_semi").dropDuplicates(list(own)).select(*[docs[n] for n in docs.columns])


def run_similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of ``documents`` that share at least 90 % of their three-word shingles."""
    return similar_documents(read_table(spark, base_dir, "documents"), width=3, percent=90)
