"""Token counts of fields and sections, with each text encoded once as a whole.

Encoding parts on their own counts tokens that the whole text does not have.
Here the whole text is encoded, every token gets its place from the byte
lengths of the tokens before it, and sections collect the tokens that start
in them.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.sources.tables import read_table

#: How the byte-level vocabulary splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_OPEN: dict = {}


def _open(name: str):
    import tiktoken

    path = SparkFiles.get(os.path.basename(name))
    if path not in _OPEN:
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}
        sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        sizes[list(ranks.values())] = [len(token) for token in ranks]
        _OPEN[path] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes
    return _OPEN[path]


def section_counts(sizes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Tokens that start in each section: the rule for tokens that cross a boundary.

    ``sizes`` are the tokens' byte lengths, ``ends`` the sections' end offsets
    in order.  The counts sum to the number of tokens.
    """
    starts = np.cumsum(sizes) - sizes
    return np.diff(np.searchsorted(starts, ends), prepend=0)


def count_tokens(df: DataFrame, sections: Column, tokenizer: str, key: str = "doc_id") -> DataFrame:
    """Tokens of every section of every text: ``key, section, n_bytes, n_tokens``.

    ``sections`` is an array of strings that make up the whole text when put
    together, separators included, such as fields or the lines of a column.
    It is encoded as one text; a token that crosses a boundary counts for the
    section in which it starts, so a section's count may be zero.  Sections
    are numbered from 0; null sections count as empty, null arrays have none.
    Repeated rows are counted each.  ``tokenizer`` is a rank file, sent to all
    executors.
    """
    df.sparkSession.sparkContext.addFile(tokenizer)
    kind = dict(df.select(key).dtypes)[key]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, lengths = _open(tokenizer)
        for batch in batches:
            rows, numbers, sizes, counts = [], [], [], []
            for i, parts in enumerate(batch.column(1).to_pylist()):
                if not parts:
                    continue
                own = np.array([len((part or "").encode()) for part in parts])
                ids = encoding.encode_ordinary("".join(part or "" for part in parts))
                rows.append(np.full(len(parts), i))
                numbers.append(np.arange(len(parts)))
                sizes.append(own)
                counts.append(section_counts(lengths[ids] if ids else np.zeros(0, np.int64), np.cumsum(own)))
            join = lambda x: np.concatenate(x) if x else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(join(rows), pa.int64())), pa.array(join(numbers), pa.int32()), pa.array(join(sizes), pa.int64()), pa.array(join(counts), pa.int64())], names=[key, "section", "n_bytes", "n_tokens"])

    return df.select(key, sections.alias("sections")).mapInArrow(count, f"`{key}` {kind}, section int, n_bytes bigint, n_tokens bigint")


def lines_of(column: str) -> Column:
    """Lines of a text column, each with the line feed that ends it."""
    return F.split(column, r"(?<=\n)")


def run_line_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of each line of every document; the vocabulary lies in the folder ``TOKENIZER_DIR``."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, lines_of("text"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
