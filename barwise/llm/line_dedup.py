"""Removing repeated lines from a corpus, exact or with one word changed.

Two lines count as equal when one word changed, added or left out makes them
equal.  Lines that could have such a partner emit all their one-word deletions
as hashed keys; lines that share a key meet its earliest line, and an edit
distance of at most one word confirms the match.  The earliest line stays.  Everything runs as
built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.storage import saved
from barwise.sources.tables import read_table

#: Shorter lines often differ in one word by chance; of them only exact repeats go.
MIN_CHARS = 40
#: Lines without text of their own: blank ones, brackets, rules, and list marks such as ``-``, ``1.2``, ``b)`` or ``(iv)``.
MARKS = r"^[^\p{L}\p{N}]*+(?:[\p{N}.,]+|[\p{Lu}\p{Ll}]|[ivxIVX]+)?[^\p{L}\p{N}]*+$"
#: Lines of up to so many words are compared by their deletions at once, longer ones only if another line begins or ends alike.
FEW_WORDS = 8


def _has_text(line: Column) -> Column:
    return ~line.rlike(MARKS)


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line with text of each document: ``doc_id, text_hash, n, line, h``."""
    rows = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("n", "line"))
    return rows.withColumn("line", F.trim("line")).where(_has_text(F.col("line"))).withColumn("h", F.xxhash64("line"))


def _ends() -> Column:
    """Hashes of a line's first and last words, as many as a partner must share.

    A changed word leaves a line of ``2 * n`` words its first or its last ``n``.
    The number doubles with the length.  A partner may be shorter by one word,
    so a line just at a step has the ends of both sizes.
    """
    size = lambda words: f"cast(pow(2, floor(log2(({words}) / 2))) as int)"
    sizes = f"array_distinct(array({size('words')}, {size('words - 1')}))"
    ends = f"flatten(transform({sizes}, c -> array(xxhash64('head', substring_index(line, ' ', c)), xxhash64('tail', substring_index(line, ' ', -c)))))"
    return F.expr(f"if(length(line) < {MIN_CHARS} or words < {FEW_WORDS}, cast(array() as array<bigint>), {ends})")


def _one_word_apart(a: str, b: str) -> Column:
    """Whether the word sequences of two lines differ by at most one word changed, added or left out.

    Then all other words stand before or after it, in both lines.
    """
    x, y = (F.split(line, r"[\x20\x09-\x0D]+") for line in (a, b))
    longer = F.greatest(F.size(x), F.size(y))
    equal = lambda v, w: F.coalesce(F.nullif(F.array_position(F.zip_with(v, w, lambda i, j: i.eqNullSafe(j)), F.lit(False)), F.lit(0)) - 1, longer)
    return (F.abs(F.size(x) - F.size(y)) <= 1) & (equal(x, y) + equal(F.reverse(x), F.reverse(y)) >= longer - 1)


def _near_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Hashes ``h`` of lines with an earlier line that differs by one word.

    ``lines`` has one row per distinct line: ``h, few, ends, doc, n``.
    """
    ends = lines.select("h", F.explode("ends").alias("end"))
    shared = ends.groupBy("end").agg(F.min("h").alias("low"), F.max("h").alias("high")).where("low <> high").select("end")
    candidates = ends.join(shared, "end").select("h").union(lines.where("few").select("h")).distinct()
    texts = saved(_lines(docs).select("h", "line").join(candidates, "h", "left_semi").distinct().join(lines.select("h", "doc", "n"), "h"), "near-lines")

    # A line is the parity of its word pairs; leaving out a word swaps two pairs for one.
    # A word that is more than half of its line is what the line says, and never left out.
    words = texts.withColumn("parts", F.expr("concat(array(''), split(line, '[\\\\x20\\\\x09-\\\\x0D]+'), array(''))"))
    words = words.withColumn("w", F.expr("transform(parts, x -> xxhash64(x))"))
    words = words.withColumn("pairs", F.expr("zip_with(slice(w, 1, size(w) - 1), slice(w, 2, size(w) - 1), (a, b) -> xxhash64(a, b))"))
    words = words.withColumn("whole", F.expr("aggregate(pairs, 0L, (a, b) -> a ^ b)"))
    changeable = "filter(sequence(1, size(w) - 2), i -> 2 * length(parts[i]) <= length(line))"
    deletions = F.expr(f"concat(array(whole), transform({changeable}, i -> whole ^ pairs[i - 1] ^ pairs[i] ^ xxhash64(w[i - 1], w[i + 1])))")
    keys = words.select("h", "doc", "n", F.explode(F.array_distinct(deletions)).alias("key"))
    first = keys.groupBy("key").agg(F.min(F.struct("doc", "n", "h")).alias("first"), F.count("*").alias("lines")).where("lines > 1")
    pairs = keys.join(first, "key").where("h <> first.h").select("h", F.col("first.h").alias("earlier")).distinct()
    here, there = texts.select("h", F.col("line").alias("a")), texts.select(F.col("h").alias("earlier"), F.col("line").alias("b"))
    return pairs.join(here, "h").join(there, "earlier").where(_one_word_apart("a", "b")).select("h").distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines to remove: ``doc_id, text_hash, numbers`` (positions from 0) for each text that has some."""
    occurrences = _lines(docs)
    counted = occurrences.withColumn("words", F.expr("length(line) - length(replace(line, ' ', '')) + 1"))
    few = F.expr(f"length(line) >= {MIN_CHARS} and words <= {FEW_WORDS}")
    lines = counted.select("doc_id", "n", "h", few.alias("few"), _ends().alias("ends")).groupBy("h", "few", "ends")
    lines = saved(lines.agg(F.min("doc_id").alias("doc"), F.min_by("n", F.struct("doc_id", "n")).alias("n"), F.count("*").alias("copies")), "lines")
    near = _near_lines(docs, lines).withColumn("near", F.lit(True))
    shared = lines.join(near, "h", "left").where("copies > 1 or near").select("h", "doc", F.col("n").alias("first"), F.coalesce("near", F.lit(False)).alias("near"))
    placed = occurrences.select("doc_id", "text_hash", "n", "h").join(shared, "h")
    return placed.where("near or not (doc_id <=> doc and n = first)").groupBy("doc_id", "text_hash").agg(F.collect_set("n").alias("numbers"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, plus ``n_removed``.

    Of equal lines the earliest stays, by ``doc_id`` and then line number, and
    so it does of one-word-different lines of at least ``MIN_CHARS``
    characters.  Lines without text, such as blank ones, stay.  Null texts stay null, empty ones empty.  Rows that repeat an id and
    text are one document and keep the same lines; a null id comes last.
    A column of ``docs`` named ``n_removed`` is replaced.
    """
    found = repeated_lines(docs).select(F.col("doc_id").alias("_repeated_id"), F.col("text_hash").alias("_repeated_hash"), F.col("numbers").alias("_repeated_lines"))
    docs = docs.drop("n_removed")
    joined = docs.join(found, docs["doc_id"].eqNullSafe(F.col("_repeated_id")) & (F.xxhash64(docs["text"]) == F.col("_repeated_hash")), "left")
    left = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_repeated_lines", i)), "\n")
    text = F.when(F.col("_repeated_lines").isNull(), F.col("text")).otherwise(left)
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns], F.greatest(F.size("_repeated_lines"), F.lit(0)).alias("n_removed"))


def documents_with_own_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines removed, without those of which that leaves no line with text."""
    cleaned = without_repeated_lines(docs)
    bare = (F.col("n_removed") > 0) & ~F.exists(F.split("text", "\n"), _has_text)
    return cleaned.where(~bare).select(*[F.col(f"`{c}`") for c in docs.columns])


def run_deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its repeated lines removed."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(docs)
