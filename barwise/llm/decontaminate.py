"""Finding benchmark items in documents, also when their numbers, names or units were exchanged.

Texts become templates: numbers, names and units turn into typed
placeholders, everything else into bare lower-case words.  Windows of eight
template words meet in a hash join; windows that are mostly placeholders, and
items shorter than a window, meet by their plain words.  Where enough of an
item lines up with a document, the words themselves are compared: either
enough of them are equal, or each value is exchanged for the same other value
everywhere.  All of it is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.sources.tables import read_table

WINDOW = 8
#: Windows with fewer words that are no placeholders are compared by their plain words.
LITERAL = 5
#: Words that a copy may have more or fewer than the item up to some place, and still be one copy.
SHIFT = 16
#: Item windows up to which their table is broadcast (some 100 MB).
BROADCAST_WINDOWS = 1_000_000

UNITS = "km m cm mm miles mile feet ft inches kg g mg pounds lb lbs l ml litres liters hours hour minutes minute seconds days weeks months years percent dollars euros usd eur"

_WHITE = r"[\x20\x09-\x0D]"
_BLACK = r"[^\x20\x09-\x0D]"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"{_WHITE}+"), "")


def _plain(text: Column) -> Column:
    """Lower-case words without punctuation around them, one for each word of a text."""
    bare = lambda word: F.btrim(word, F.lit(".,;:!?()[]\"'“”‘’«»"))
    return F.transform(_words(F.lower(text)), lambda word: F.when(bare(word) == "", word).otherwise(bare(word)))


def _template(text: Column) -> Column:
    """Template words of a text, one for each of its words.

    Every pattern starts with the characters it looks for and looks behind
    only from there, which keeps the scan of ordinary text cheap.
    """
    numbers = F.regexp_replace(text, r"\d[^\x20\x09-\x0D]*+", "0")
    units = F.regexp_replace(numbers, rf"{_WHITE}(?<=0.)(?:{'|'.join(UNITS.split())})(?![\p{{L}}\d])", " 1")
    text = F.when(text.rlike(r"\d"), units).otherwise(text)
    text = F.regexp_replace(text, rf"\p{{Lu}}(?<=[^.!?:\x20\x09-\x0D]{_WHITE}.)\p{{Ll}}++(?!\p{{L}})", "2")
    # A word of punctuation alone keeps its place.
    return _words(F.lower(F.regexp_replace(text, rf"[.,;:!?)\"'\]](?<={_BLACK}.)[.,;:!?)\"'\]]*+(?!{_BLACK})", "")))


def _item_windows(items: DataFrame) -> DataFrame:
    """Windows to look for: ``item_id, n, p, size, plain, h`` (``p`` from 0 in an item of ``n`` words)."""
    literal = f"size(filter(slice(template, p + 1, {WINDOW}), w -> w not in ('0', '1', '2'))) >= {LITERAL}"
    long = items.where(F.size("template") >= WINDOW).select("*", F.explode(F.expr(f"sequence(0, size(template) - {WINDOW})")).alias("p")).withColumn("size", F.lit(WINDOW)).withColumn("plain", ~F.expr(literal))
    # The first word of an item may look like a name inside a document.
    short = items.where(F.size("template").between(1, WINDOW)).select("*", F.lit(0).alias("p"), F.size("template").alias("size"), F.lit(True).alias("plain"))
    h = F.expr("xxhash64(slice(if(plain, item_words, template), p + 1, size))")
    return long.unionByName(short).select("item_id", F.size("template").alias("n"), "p", "size", "plain", h.alias("h")).distinct()


def _text_windows(texts: DataFrame, plain_sizes: list[int]) -> DataFrame:
    """Windows at every word of the texts: ``text_hash, k, plain, h``; plain ones only of the given sizes."""
    hashes = F.expr(f"if(size(template) < {WINDOW}, array(), transform(sequence(1, size(template) - {WINDOW - 1}), i -> xxhash64(slice(template, i, {WINDOW}))))")
    found = texts.select("text_hash", _template(F.col("text")).alias("template")).select("text_hash", F.posexplode(hashes).alias("k", "h")).withColumn("plain", F.lit(False))
    for size in plain_sizes:
        hashes = F.expr(f"if(size(words) < {size}, array(), transform(sequence(1, size(words) - {size - 1}), i -> xxhash64(slice(words, i, {size}))))")
        more = texts.select("text_hash", _plain(F.col("text")).alias("words")).select("text_hash", F.posexplode(hashes).alias("k", "h"))
        found = found.unionByName(more.withColumn("plain", F.lit(True)))
    return found


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Benchmark items found in texts: ``text_hash, item_id, start, share``.

    ``docs`` needs ``text``, ``benchmark`` needs ``item_id`` and ``text``.
    One row per distinct text (``text_hash`` is its xxhash64), item and place
    (``start``, in words) where the matching windows span at least
    ``min_share`` of the item, words put in or left out between them
    notwithstanding, and as much is equal word for word or exchanged values are
    consistent.  Null and empty texts match nothing; repeated rows give the
    rows of one.  Shared runs count from eight words on; items of up to eight
    words are found where they stand whole, even those of a single word.
    """
    texts = docs.where("text is not null").select("text", F.xxhash64("text").alias("text_hash"))
    items = benchmark.where("text is not null").select("item_id", _plain(F.col("text")).alias("item_words"), _template(F.col("text")).alias("template")).distinct().checkpoint()
    windows = _item_windows(items).checkpoint()
    plain_sizes = sorted(row["size"] for row in windows.where("plain").select("size").distinct().collect())
    if windows.count() <= BROADCAST_WINDOWS:
        windows = F.broadcast(windows)

    # A run is a part of an item, from word ``low`` to before ``high``, at one offset in a text.
    runs = _text_windows(texts, plain_sizes).join(windows, ["plain", "h"]).groupBy("text_hash", "item_id", "n", (F.col("k") - F.col("p")).alias("start"))
    runs = runs.agg(F.min("p").alias("low"), F.max(F.col("p") + F.col("size")).alias("high"))
    # Ranges of offsets overlap by half, so that offsets up to SHIFT apart share one.
    near = F.explode(F.expr(f"array(floor(start / {SHIFT}), floor(start / {SHIFT}) - 1)")).alias("range")
    places = runs.select("*", near).groupBy("text_hash", "item_id", "n", "range").agg(F.sort_array(F.collect_list(F.struct("start", "low", "high"))).alias("runs"))
    covered = F.expr("size(array_distinct(flatten(transform(runs, r -> sequence(r.low, r.high - 1)))))")
    places = places.select("text_hash", "item_id", "runs", (covered / F.col("n")).alias("share")).where(F.col("share") >= min_share).distinct().checkpoint()

    hashes = places.select("text_hash").distinct()
    if hashes.count() <= BROADCAST_WINDOWS:
        hashes = F.broadcast(hashes)
    again = texts.join(hashes, "text_hash", "left_semi").dropDuplicates(["text_hash"]).select("text_hash", _plain(F.col("text")).alias("words"), _template(F.col("text")).alias("doc_template"))
    pairs = F.expr("flatten(transform(runs, r -> transform(sequence(r.low, r.high - 1), i -> struct(i, r.start + i as at, exists(runs, s -> s.start <> r.start and s.low <= i and i < s.high) as twice))))")
    equal = F.expr("size(array_distinct(transform(filter(pairs, x -> item_words[x.i] = get(words, x.at)), x -> x.i))) / size(item_words)")
    # Where two runs overlap, a value has another number of words than in the item.
    slots = F.expr(
        "array_distinct(transform(filter(pairs, x -> not x.twice and template[x.i] in ('0', '1', '2') and get(doc_template, x.at) = template[x.i]), "
        "x -> struct(item_words[x.i] as here, words[x.at] as there)))"
    )
    checked = places.join(again, "text_hash").join(items, "item_id").withColumn("pairs", pairs).withColumn("equal", equal).withColumn("slots", slots)
    checked = checked.where((F.col("equal") >= min_share) | F.expr("size(slots) = size(array_distinct(slots.here))"))
    return checked.groupBy("text_hash", "item_id", F.expr("runs[0].start").alias("start")).agg(F.max("share").alias("share"))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id, item_id, share`` of the item found."""
    found = benchmark_matches(docs, benchmark, min_share).groupBy("text_hash", "item_id").agg(F.max("share").alias("share"))
    ids = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    return ids.join(found, "text_hash").select("doc_id", "item_id", "share")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item; columns as given."""
    found = benchmark_matches(docs, benchmark, min_share).select("text_hash").distinct()
    return docs.join(found, F.xxhash64(docs["text"]) == found["text_hash"], "left_anti")


def run_contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pairs of a document and a benchmark item it contains."""
    return contaminated_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
