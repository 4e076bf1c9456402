"""Document fingerprints: the smallest hashes of a text's word shingles.

Of all distinct shingle hashes of a text a fingerprint keeps the ``SIZE``
smallest.  Texts that share shingles share small hashes, so two fingerprints
tell how alike their texts are, how much of one lies in the other, and how
many distinct shingles a text has.  The smallest hashes of several parts are
those of the whole, so fingerprints of parts merge without the texts.
Everything runs as built-in column functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hashes kept; texts with fewer distinct shingles are compared exactly.
SIZE = 256
#: Words per shingle.
WIDTH = 5


def _joined(hashes: str, others: str, step: int) -> Column:
    """Hashes of each entry of ``hashes`` with the entry of ``others`` that lies ``step`` places later."""
    return F.expr(f"if(size({others}) <= {step}, array(), zip_with(slice({hashes}, 1, size({others}) - {step}), slice({others}, {step + 1}, size({others}) - {step}), (a, b) -> xxhash64(a, b)))")


def add_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name``: the fingerprint of column ``text``, ascending hashes.

    Words lie between ASCII white space and count in lower case.  A text with
    fewer than ``WIDTH`` words has one shingle, its whole word sequence; null,
    empty and wordless texts have none and an empty fingerprint.  Equal texts
    have equal fingerprints.
    """
    words = F.array_remove(F.split(F.lower(F.col(f"`{text}`")), r"[\x20\x09-\x0D]+"), "")
    df = df.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
    # Shingles of doubling length first, then the rest of the width word by word.
    hashes, length = "_words", 1
    while length < WIDTH:
        step = min(length, WIDTH - length)
        longer = f"_words{length + step}"
        df = df.withColumn(longer, _joined(hashes, hashes if step == length else "_words", length))
        hashes, length = longer, length + step
    shingles = F.when(F.size("_words") >= WIDTH, F.col(hashes)).when(F.size("_words") > 0, F.array(F.xxhash64("_words"))).otherwise(F.array().cast("array<bigint>"))
    return df.withColumn("_shingles", shingles).drop(*[c for c in df.columns if c.startswith("_words")]).withColumn(name, F.slice(F.sort_array(F.array_distinct("_shingles")), 1, SIZE)).drop("_shingles")


def merged(a: Column | str, b: Column | str) -> Column:
    """Fingerprint of two texts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, SIZE)


def resemblance(a: Column | str, b: Column | str) -> Column:
    """Share of common shingles among all shingles of two texts, 0 to 1; 1 for two texts without any."""
    whole = F.array(merged(a, b))  # in an array, so that it is computed once
    both = F.array_intersect(a, b)
    return F.get(F.transform(whole, lambda u: F.when(F.size(u) == 0, 1.0).otherwise(F.try_divide(F.size(F.array_intersect(both, u)), F.size(u)))), F.lit(0))


def containment(a: Column | str, b: Column | str) -> Column:
    """Share of the shingles of ``a`` that ``b`` has too, 0 to 1.

    Null if ``a`` has none, or none small enough for the fingerprint of a far
    longer ``b`` to tell.
    """
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    # Up to the last hash of a full fingerprint all hashes of its text are known.
    known = lambda x: F.when(F.size(x) == SIZE, F.try_element_at(x, F.lit(-1))).otherwise(F.lit((1 << 63) - 1))
    limit = F.array(F.least(known(a), known(b)))
    below = lambda x: F.get(F.transform(limit, lambda last: F.size(F.filter(x, lambda h: h <= last))), F.lit(0))
    return F.try_divide(below(F.array_intersect(a, b)), below(a))


def distinct_shingles(a: Column | str) -> Column:
    """Number of distinct shingles of a text: exact below ``SIZE``, from there on estimated."""
    place = (F.try_element_at(a, F.lit(SIZE)).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < SIZE, F.size(a).cast("double")).otherwise(F.try_divide(F.lit(SIZE - 1.0), place))


def as_text(a: Column | str) -> Column:
    """A fingerprint as one string (Base64 of its hashes, 8 bytes each)."""
    return F.base64(F.unhex(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")))


def merge_fingerprints(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """One fingerprint per group of rows: ``keys`` and ``name``.

    Hashes are dealt out by group and value and cut to the smallest of each
    group before they meet, so a group may hold any share of the rows.  Groups
    whose fingerprints are all empty or null do not appear.
    """
    hashes = df.select(*keys, F.explode(name).alias("_hash")).distinct()
    smallest = hashes.withColumn("_place", F.row_number().over(Window.partitionBy(*keys).orderBy("_hash"))).where(F.col("_place") <= SIZE)
    return smallest.groupBy(*keys).agg(F.sort_array(F.collect_list("_hash")).alias(name))
