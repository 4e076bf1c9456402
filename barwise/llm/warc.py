"""Writing pages as compressed WARC archives and reading archives back.

Reading splits files at the version line that starts a record.  A payload may
hold that line too, so each piece is only a candidate: its header says where
the next record would start.  Following these offsets from the start of the
file reaches the true records and nothing else.

One scan takes everything that an index of the archives needs from each piece:
its size, its header, and size and digest of its payload.  Texts are read
again only where a record has several pieces, or for the payloads themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from barwise.llm.storage import new_folder, saved
from barwise.sources.tables import read_table

VERSION = "WARC/1.1\r\n"
END = "\r\n\r\n"
#: Payloads below this size are stored each, whatever their copies.
REVISIT_BYTES = 1000
#: Records per archive file; one task reads a file.
FILE_RECORDS = 20_000
#: Payloads with copies up to which a table of them is broadcast (some 100 MB).
BROADCAST_DIGESTS = 500_000


def page_records(pages: DataFrame) -> DataFrame:
    """Decide what is stored: ``page_id, url, payload, payload_bytes, payload_digest, record_type, refers_to``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; a null html is an empty
    payload.  Of pages with equal payloads of at least ``REVISIT_BYTES`` those
    with the largest id are responses, the others revisit it.  Repeated rows
    of such a page are all responses.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    pages = pages.withColumns({"payload_bytes": F.octet_length("payload").cast("bigint"), "payload_digest": F.sha1("payload")})
    latest = pages.where(F.col("payload_bytes") >= REVISIT_BYTES).groupBy(F.col("payload_digest").alias("digest")).agg(F.max("page_id").alias("latest"), F.count("*").alias("n")).where("n > 1").drop("n").checkpoint()
    joined = pages.join(F.broadcast(latest) if latest.count() <= BROADCAST_DIGESTS else latest, F.col("payload_digest") == F.col("digest"), "left").drop("digest")
    revisit = F.col("latest").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("latest"))
    return joined.select(
        "page_id", "url", "payload", "payload_bytes", "payload_digest", F.when(revisit, "revisit").otherwise("response").alias("record_type"), F.when(revisit, F.col("latest")).alias("refers_to")
    )


def write_archives(records: DataFrame, path: str) -> None:
    """Write records of :func:`page_records` as WARC files below ``path``, each compressed as a whole.

    Revisits keep the size and digest of their payload in the header and no
    copy of it.  Spark's text writer commits the files, so a task that is run
    again leaves no half archive.
    """
    line = lambda name, value: F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))).otherwise("")
    revisit = F.col("record_type") == "revisit"
    block = F.when(revisit, "").otherwise(F.col("payload"))
    header = F.concat(
        F.lit(VERSION),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")),
        line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        line("WARC-Payload-Length", F.col("payload_bytes")),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.octet_length(block)),
        F.lit("\r\n"),
    )
    records.select(F.concat(header, block).alias("value")).write.option("lineSep", END).option("maxRecordsPerFile", FILE_RECORDS).option("compression", "gzip").text(path)


def _field(name: str) -> Column:
    return F.regexp_extract("header", rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1)


def _texts(spark: SparkSession, path: str) -> DataFrame:
    """Text between version lines: ``value, file, hash``."""
    raw = spark.read.option("lineSep", VERSION).text(path)
    return raw.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.xxhash64("value").alias("hash"))


def _body(value: str) -> Column:
    """What follows the header in ``value``, without the end of the record."""
    body = f"substring({value}, length(header) + {len(END) + 1})"
    return F.expr(f"left({body}, length({body}) - {len(END)})")


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """What an index needs of each piece: ``file, at, size, hash, header, payload_bytes, payload_digest``.

    ``at`` is the offset of the piece's version line.
    """
    raw = _texts(spark, path).withColumn("header", F.substring_index("value", END, 1)).withColumn("body", _body("value"))
    raw = raw.select("file", "block", F.monotonically_increasing_id().alias("k"), F.octet_length("value").cast("bigint").alias("size"), "hash", "header", F.octet_length("body").cast("bigint").alias("payload_bytes"), F.sha1("body").alias("payload_digest"))
    raw = saved(raw, "archive-pieces")  # fixes the numbering
    length = F.col("size") + len(VERSION)
    blocks = raw.groupBy("file", "block").agg(F.sum(length).alias("bytes"))
    blocks = blocks.withColumn("before", F.sum("bytes").over(Window.partitionBy("file").orderBy("block")) - F.col("bytes")).drop("bytes")
    within = raw.withColumn("within", F.sum(length).over(Window.partitionBy("file", "block").orderBy("k")) - length)
    placed = within.join(blocks, ["file", "block"]).withColumn("at", F.col("before") + F.col("within") - len(VERSION))
    return placed.where("at >= 0").select("file", "at", "size", "hash", "header", "payload_bytes", "payload_digest")


def _reachable(candidates: DataFrame) -> DataFrame:
    """Candidates ``file, at, next`` that the chain of offsets from 0 reaches: ``file, at``.

    Candidates that follow each other without a gap are one run; only where a
    payload holds a version line does a chain jump between runs.  Jumps double
    in length each round.
    """
    order = Window.partitionBy("file").orderBy("at")
    linked = candidates.withColumn("new", F.when(F.lag("next").over(order) == F.col("at"), 0).otherwise(1))
    runs = linked.withColumn("run", F.sum("new").over(order)).drop("new").checkpoint()
    ends = runs.groupBy("file", "run").agg(F.max_by("next", "at").alias("next"))
    # A jump may enter a run in its middle; what follows there is reached, what lies before is not.
    entries = runs.select("file", F.col("at").alias("next"), F.col("run").alias("to"), F.col("at").alias("entry"))
    jumps = ends.join(entries, ["file", "next"]).select("file", "run", "to", "entry").checkpoint()
    reached = runs.where("at = 0").select("file", "run", F.col("at").alias("entry")).checkpoint()
    while jumps.take(1):
        step = jumps.select("file", "run", "to", F.col("entry").alias("at"))
        more = reached.join(step, ["file", "run"]).select("file", F.col("to").alias("run"), F.col("at").alias("entry"))
        reached = reached.union(more).groupBy("file", "run").agg(F.min("entry").alias("entry")).checkpoint()
        second = jumps.select("file", F.col("run").alias("to"), F.col("to").alias("last"), F.col("entry").alias("final"))
        jumps = jumps.join(second, ["file", "to"]).select("file", "run", F.col("last").alias("to"), F.col("final").alias("entry")).checkpoint()
    return runs.join(reached, ["file", "run"]).where("at >= entry").select("file", "at", "next")


def _whole_records(spark: SparkSession, path: str, records: DataFrame) -> DataFrame:
    """``records`` (``file, start, header, pieces``) with their ``payload``, put together from all their pieces.

    ``pieces`` lists offset and hash of each; texts are found by their hash.
    """
    wanted = records.select("file", "start", F.explode("pieces").alias("piece")).select("file", "start", "piece.*")
    texts = _texts(spark, path).join(wanted.select("file", "hash").distinct(), ["file", "hash"], "left_semi").dropDuplicates(["file", "hash"])
    parts = wanted.join(texts, ["file", "hash"]).groupBy("file", "start").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "value"))), lambda x: x["value"]), VERSION).alias("value"))
    return records.join(parts, ["file", "start"]).withColumn("payload", _body("value")).drop("value")


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """Index of all WARC files below ``path``: ``file, at, header, payload_bytes, payload_digest, pieces``.

    Offsets count uncompressed bytes.  Version lines inside payloads do not
    start a record.  Files without a valid chain from their start give the
    records up to the break.
    """
    pieces = saved(_pieces(spark, path), "archive-index")
    header_bytes = F.octet_length("header") + len(VERSION) + len(END)
    length = _field("Content-Length").try_cast("bigint")
    candidates = pieces.select("file", "at", F.when(length >= 0, F.col("at") + header_bytes + length + len(END)).alias("next"))
    records = _reachable(candidates.where("next is not null"))
    # Every piece belongs to the last record that starts at or before it.
    whole = (F.col("next") == F.col("at") + F.col("size") + len(VERSION)).alias("whole")
    start = F.when(F.col("next").isNotNull(), F.struct(F.col("at").alias("start"), "next", "header", whole))
    owner = F.last(start, True).over(Window.partitionBy("file").orderBy("at"))
    placed = pieces.join(records, ["file", "at"], "left").withColumn("record", owner).where("at < record.next").checkpoint()
    simple = placed.where("record.whole").select("file", "at", "header", "payload_bytes", "payload_digest", F.array(F.struct("at", "hash")).alias("pieces"))
    # Records cut by version lines in their payload have several pieces.
    cut = placed.where("not record.whole")
    if not cut.take(1):
        return simple
    parts = cut.groupBy("file", "record.start", "record.header").agg(F.collect_list(F.struct("at", "hash")).alias("pieces"))
    mended = _whole_records(spark, path, parts.checkpoint())
    return simple.union(mended.select("file", "start", "header", F.octet_length("payload").cast("bigint"), F.sha1("payload"), "pieces"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC files below ``path`` with their texts: ``file, at, header, payload``."""
    records = index_archives(spark, path).select("file", F.col("at").alias("start"), "header", "pieces")
    return _whole_records(spark, path, records).select("file", F.col("start").alias("at"), "header", "payload")


def archived_pages(index: DataFrame) -> DataFrame:
    """Pages as an index of archives describes them, with size and digest taken from stored payloads."""
    id_in = lambda name: F.regexp_extract(_field(name), r"<urn:page:(-?\d+)>", 1).try_cast("bigint")
    stored = _field("WARC-Type") == "response"
    return index.select(
        id_in("WARC-Record-ID").alias("page_id"),
        F.when(stored, F.col("payload_bytes")).otherwise(_field("WARC-Payload-Length").try_cast("bigint")).alias("payload_bytes"),
        F.when(stored, F.col("payload_digest")).otherwise(F.regexp_extract(_field("WARC-Payload-Digest"), "sha1:([0-9a-f]+)", 1)).alias("payload_digest"),
        _field("WARC-Type").alias("record_type"),
        id_in("WARC-Refers-To").alias("refers_to"),
        F.nullif(_field("WARC-Target-URI"), F.lit("")).alias("url"),
    )


def run_archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list what they hold."""
    path = new_folder(spark, "archives")
    write_archives(page_records(read_table(spark, base_dir, "pages")), path)
    return archived_pages(index_archives(spark, path))
