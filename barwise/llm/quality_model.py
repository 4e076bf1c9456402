"""Quality classifier: regularised quadratic discriminant analysis of document statistics.

Each class is a Gaussian over transformed statistics of the text.  Its
covariance is shrunk towards the pooled one and towards a scaled identity, and
kept as a Cholesky factor; a text's score is the difference of the two log
densities, turned into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.storage import saved
from barwise.sources.tables import read_table

STATISTICS = ("log_words", "word_length", "symbols", "capitals", "marks", "digits", "distinct", "echoes", "repeated_lines", "line_length")
#: Weight of the pooled covariance, and of the identity, in each class covariance.
POOLED, IDENTITY = 0.2, 0.02
#: Rarer class outcomes than this are not believed, however small a class density is.
FLOOR = 40.0

_CLASSES = np.zeros(256, np.int64)  # of a byte: 0 other, 1 symbol, 2 capital, 3 punctuation, 4 digit, 5 white space
for _kind, _members in ((1, b"#*$%&|<>"), (2, bytes(range(65, 91))), (3, b"!?.,;:\"'()-"), (4, b"0123456789"), (5, b" \t\n\x0b\x0c\r")):
    _CLASSES[list(_members)] = _kind


class Discriminant(NamedTuple):
    """Means, inverse Cholesky factors and log determinants of the two classes, and their log prior odds."""

    means: np.ndarray
    whiten: np.ndarray
    log_dets: np.ndarray
    log_odds: float


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of a whole text, in the order of ``STATISTICS``; zeros without words."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n = len(words)
    kinds = np.bincount(_CLASSES[np.frombuffer(data, np.uint8)], minlength=6)
    chars = len(data) - kinds[5]
    lines = [x for x in data.split(b"\n") if x.strip()]
    echoes = sum(map(bytes.__eq__, words[1:], words))
    root = lambda share: float(share) ** 0.5
    return [
        np.log(n), np.log(chars / n), root(kinds[1] / chars), root(kinds[2] / chars), root(kinds[3] / chars), root(kinds[4] / chars),
        np.log(len(set(words)) / n) / (1 + np.log(n)), root(echoes / n), root(1 - len(set(lines)) / len(lines)), np.log(n / len(lines)),
    ]


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics ``x`` of each whole text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], names=["doc_id", "x"])

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text").mapInArrow(measure, "doc_id bigint, x array<double>")


def fit(labelled: DataFrame) -> Discriminant:
    """Fit to all rows of ``x`` and ``label`` (0 or 1).

    Executors sum counts, values and products; only these sums reach the
    driver.  A class without rows takes the other's shape and prior odds of
    one row.
    """
    d = len(STATISTICS)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 1 + d + d * d))
        for batch in batches:
            x, y = np.array(batch.column(0).to_pylist(), float).reshape(-1, d), batch.column(1).to_numpy()
            for label in (0, 1):
                own = x[y == label]
                sums[label] += np.concatenate([[len(own)], own.sum(0), (own.T @ own).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([0, 1], pa.int32()), pa.array(sums.tolist(), pa.list_(pa.float64()))], names=["label", "sums"])

    parts = labelled.selectExpr("x", "cast(label as int) label").mapInArrow(add_up, "label int, sums array<double>")
    totals = np.zeros((2, 1 + d + d * d))
    for row in parts.select("label", F.posexplode("sums").alias("i", "v")).groupBy("label", "i").agg(F.sum("v").alias("v")).collect():
        totals[row.label, row.i] = row.v

    counts = np.maximum(totals[:, 0], 1)
    means = totals[:, 1 : 1 + d] / counts[:, None]
    scatter = totals[:, 1 + d :].reshape(2, d, d) - counts[:, None, None] * means[:, :, None] * means[:, None, :]
    pooled = scatter.sum(0) / counts.sum()
    whiten, log_dets = [], []
    for label in (0, 1):
        shape = (1 - POOLED) * scatter[label] / counts[label] + POOLED * pooled
        shape = (1 - IDENTITY) * shape + IDENTITY * max(np.trace(pooled) / d, 1e-6) * np.eye(d)
        factor = np.linalg.cholesky(shape)
        whiten.append(np.linalg.inv(factor))
        log_dets.append(2 * np.log(np.diag(factor)).sum())
    return Discriminant(means, np.array(whiten), np.array(log_dets), float(np.log(counts[1] / counts[0])))


def scores(model: Discriminant, x: np.ndarray) -> np.ndarray:
    """Probability of label 1 for rows of statistics."""
    density = [-0.5 * ((((x - model.means[k]) @ model.whiten[k].T) ** 2).sum(1) + model.log_dets[k]) for k in (0, 1)]
    return 1 / (1 + np.exp(-np.clip(density[1] - density[0] + model.log_odds, -FLOOR, FLOOR)))


def score_texts(measured: DataFrame, model: Discriminant) -> DataFrame:
    """``doc_id, score`` for a table of :func:`text_statistics`."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column(1).to_pylist(), float).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores(model, x))], names=["doc_id", "score"])

    return measured.select("doc_id", "x").mapInArrow(judge, "doc_id bigint, score double")


def classify_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every text of ``docs`` by the labels given: ``doc_id, score, predicted``.

    ``labels`` needs ``doc_id`` and ``quality``; rows with a null in either
    are ignored, repeated ones count each.  Null, empty and blank texts have
    zero statistics and a score like any other.  Repeated rows score alike.
    """
    measured = saved(text_statistics(docs), "text-statistics")
    known = labels.where("quality in (0, 1)").selectExpr("doc_id", "quality as label")
    model = fit(measured.join(known, "doc_id").select("x", "label"))
    return score_texts(measured, model).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def run_quality_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths; ``held_out`` marks the rest."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs, labels = (read_table(spark, base_dir, name) for name in ("documents", "labels"))
    return classify_quality(docs, labels.where(~held_out)).select("doc_id", held_out.alias("held_out"), "score", "predicted")
