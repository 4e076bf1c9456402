"""Language of texts by compression: the dictionary that shortens a text most names its language.

Each language has a raw-content dictionary of sample text.  A text is
compressed in blocks with every dictionary; the smallest total wins, and its
lead over the second gives the score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from barwise.sources.tables import read_table

#: Sample of one language: so many whole documents at most, and none more once they have so many characters.
SAMPLE_DOCS = 150
SAMPLE_CHARS = 1_000_000
#: Characters compressed at a time; longer blocks would learn from themselves instead of the dictionary.
BLOCK = 1000
#: Relative lead below which an answer counts as rejected.
MIN_MARGIN = 0.01

_MARKS = regex.compile(r"[^\p{L}\s]+")
_SEARCH = {"min_match": 3, "strategy": zstandard.STRATEGY_LAZY, "write_content_size": False}


def _plain(text: str) -> str:
    """The words in lower case, letters only: shouting and marks say nothing of a language."""
    return " ".join(_MARKS.sub("", text.lower()).split())


def language_samples(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """Dictionary content of each ``lang``: the whole texts of the documents of lowest hash.

    Every text with a letter can be drawn, so every language with one is
    learned.  At most ``sample_docs`` texts of a language reach the driver, and
    none after those that reach ``sample_chars`` characters.  Hot languages are
    thinned by hash first, so no task ranks all their rows.
    """
    docs = docs.where(r"lang is not null and text rlike r'\p{L}'").select("lang", "doc_id", "text")
    sizes = docs.groupBy("lang").count().withColumn("share", F.least(F.lit(1.0), 20.0 * sample_docs / F.col("count")))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30))
    drawn = docs.select("lang", draw.alias("draw"), "text").join(F.broadcast(sizes), "lang").where(F.col("draw") < F.col("share") * (1 << 30))
    in_order = Window.partitionBy("lang").orderBy("draw", "text")
    ranked = drawn.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= sample_docs)
    before = F.sum(F.length("text")).over(Window.partitionBy("lang").orderBy("rank")) - F.length("text")
    ranked = ranked.withColumn("before", before).where(F.col("before") < sample_chars)
    samples: dict[str, list[str]] = {}
    for row in ranked.orderBy("lang", "rank").select("lang", "text").collect():
        samples.setdefault(row.lang, []).append(row.text)
    return {lang: "\n".join(map(_plain, texts)).encode() for lang, texts in samples.items()}


def identify_language(docs: DataFrame, samples: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """Language of each text: ``doc_id, lang_pred, score, rejected``.

    ``docs`` needs ``doc_id`` and ``text``.  ``score`` runs from 0 to 1 and
    grows with the lead over the second language; ``rejected`` marks leads
    below ``min_margin`` (ties included, which the first name in order wins).
    Texts of a few words may be too short to compress and tie.
    Null texts, texts without a letter, and all texts if there are no samples
    give ``und`` with score 0.  Repeated rows each get their own answer.
    """
    languages = sorted(samples)
    shared = docs.sparkSession.sparkContext.broadcast(samples)
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = []
        search = zstandard.ZstdCompressionParameters.from_level(5, **_SEARCH)
        for lang in languages:
            content = zstandard.ZstdCompressionDict(shared.value[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(compression_params=search)
            coders.append(zstandard.ZstdCompressor(dict_data=content, compression_params=search).compress)
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                text = _plain(text or "")
                if not text or not coders:
                    rows.append(("und", 0.0, True))
                    continue
                blocks = [text[i : i + BLOCK].encode() for i in range(0, len(text), BLOCK)]
                sizes = [sum([len(code(block)) for block in blocks]) for code in coders]
                best = min(range(len(sizes)), key=sizes.__getitem__)
                second = min([s for i, s in enumerate(sizes) if i != best], default=2 * sizes[best])
                margin = (second - sizes[best]) / second
                rows.append((languages[best], 1 - math.exp(-20 * margin), margin < min_margin))
            columns = list(zip(*rows, strict=True)) or [[]] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:], strict=True))], schema=schema)

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text").mapInArrow(identify, "doc_id bigint, lang_pred string, score double, rejected boolean")


def run_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them.

    ``held_out`` marks the documents whose text no dictionary may hold.
    """
    docs = read_table(spark, base_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = identify_language(docs, language_samples(docs.where("doc_id is not null").where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
