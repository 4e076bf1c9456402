"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, base_dir)``
and works on everything that the step before kept; all but the last return
the columns of ``documents``.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.decontaminate import without_benchmark
from barwise.llm.line_dedup import documents_with_own_lines
from barwise.llm.ngram_join import one_of_each_group
from barwise.llm.packing import packed_documents
from barwise.llm.quality_rules import accepted
from barwise.llm.storage import saved
from barwise.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the current rule policy rejects."""
    return accepted(docs, "v2")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the earliest of equal lines, and documents that still have a line of their own."""
    return documents_with_own_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return one_of_each_group(docs, width=5, percent=80)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_benchmark(docs, read_table(spark, base_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place all documents in sequences of 4096 tokens."""
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality_rules", keep_good_texts),
    ("line_dedup", remove_repeated_lines),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again by the next."""
    docs = read_table(spark, base_dir, "documents")
    return reduce(lambda df, stage: saved(stage[1](spark, df, base_dir), stage[0]), STAGES, docs)
