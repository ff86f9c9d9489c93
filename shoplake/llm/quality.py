"""A document quality classifier: regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics.  Each class gets
a normal distribution whose covariance is shrunk towards its diagonal.  The
score is the difference of the two log densities, from Mahalanobis distances
through the Cholesky factors, which are computed once.

Spark sums the class moments over every labelled document, so the driver only
ever sees one mean and one covariance for each class.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.common import read_corpus_table, stored, text_slices

SHRINKAGE = 0.1

# Bytes that each statistic counts, as a share of the text.
_COUNTED = {
    "upper": bytes(range(0x41, 0x5B)),
    "digits": b"0123456789",
    "stops": b".,;:?",
    "symbols": b"!\"#$%&'()*+-/<=>@[\\]^_`{|}~",
    "breaks": b"\n",
}
STATISTICS = ("length", "word_length", "distinct_words", "repeated_words", "longest_word", *_COUNTED)


def text_statistics(text: str) -> list[float]:
    """The transformed statistics of a whole text, in order of ``STATISTICS``:
    logarithms of sizes and of shares, each share with half a count added, so
    that an empty text has a defined value too."""
    data = text.encode("utf-8", "replace")
    size = len(data)
    words = text.split()
    count = len(words)
    share = lambda part, whole: float(np.log((part + 0.5) / (whole + 1)))
    return [
        float(np.log1p(size)),
        float(np.log1p(size / (count + 1))),
        # Long texts repeat words by nature: compare with the square root.
        share(len(set(words)), count) + 0.15 * float(np.log1p(count)),
        share(sum(map(operator.eq, words, words[1:])), count),
        float(np.log1p(max(map(len, words), default=0))),
        *(share(size - len(data.translate(None, counted)), size) for counted in _COUNTED.values()),
    ]


def document_statistics(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, statistics array<double>``; a null text counts as empty."""
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = [text_statistics(text or "") for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(rows, pa.list_(pa.float64()))], names=["id", "statistics"]
            )

    return texts.mapInArrow(measured, f"id {texts.schema['id'].dataType.simpleString()}, statistics array<double>")


@dataclass
class ClassDensity:
    """A class's normal density, with its covariance's Cholesky factor inverted."""

    mean: np.ndarray
    whitening: np.ndarray
    offset: float

    @classmethod
    def from_moments(cls, count: float, total: np.ndarray, products: np.ndarray, prior: float, shrinkage: float):
        mean = total / count
        covariance = products / count - np.outer(mean, mean)
        spread = np.diag(np.diag(covariance)) + 1e-3 * np.eye(len(mean))
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * spread + 1e-6 * np.eye(len(mean)))
        return cls(mean, np.linalg.inv(factor), float(np.log(prior) - np.log(np.diag(factor)).sum()))

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        return self.offset - 0.5 * (((rows - self.mean) @ self.whitening.T) ** 2).sum(axis=1)


@dataclass
class QualityModel:
    """Both classes' densities; without them every document is undecided."""

    low: ClassDensity | None = None
    high: ClassDensity | None = None

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of high quality, from 0 to 1."""
        if self.low is None or self.high is None:
            return np.full(len(rows), 0.5)
        return 1 / (1 + np.exp(np.clip(self.low.log_density(rows) - self.high.log_density(rows), -500, 500)))


def fit_quality(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> QualityModel:
    """Fit on all rows of ``labelled (statistics, quality)``.

    ``quality`` is 1 for good and 0 for poor documents; rows with another or
    no value are left out.  Unless both classes have rows, the model gives
    every document the score 0.5.
    """
    size = len(STATISTICS)
    x = [F.col("statistics")[i] for i in range(size)]
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = {
        row["quality"]: row
        for row in labelled.filter(F.col("quality").isin(0, 1))
        .groupBy("quality")
        .agg(
            F.count("*").alias("n"),
            F.array(*map(F.sum, x)).alias("total"),
            F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("products"),
        )
        .collect()
    }
    if set(sums) != {0, 1}:
        return QualityModel()
    everything = sum(row["n"] for row in sums.values())
    densities = []
    for quality in (0, 1):
        row = sums[quality]
        products = np.zeros((size, size))
        for (i, j), value in zip(pairs, row["products"]):
            products[i, j] = products[j, i] = value
        densities.append(
            ClassDensity.from_moments(row["n"], np.array(row["total"]), products, row["n"] / everything, shrinkage)
        )
    return QualityModel(*densities)


def score_statistics(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """``statistics`` with the column ``score``."""

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack(rows.to_numpy())) if len(rows) else [], dtype=float)

    return statistics.withColumn("score", score("statistics"))


def keep_good(documents: DataFrame, model: QualityModel, least: float = 0.5, text_column: str = "text") -> DataFrame:
    """The rows of ``documents`` whose text scores at least ``least``; a null
    text counts as empty."""

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_column):
            rows = [text_statistics(text or "") for text in part.column(text_column).to_pylist()]
            yield part.filter(pa.array(model.scores(np.array(rows)) >= least))

    return documents.mapInArrow(good, documents.schema)


def training_rows(statistics: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics with the quality that ``labels (doc_id, quality)`` gives them."""
    return statistics.join(
        labels.select(F.col("doc_id").alias("id"), "quality").filter(F.col("quality").isNotNull()), "id"
    ).select("statistics", "quality")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels;
    ``held_out`` marks the documents whose labels were not used."""
    statistics = stored(document_statistics(read_corpus_table(spark, tables_dir, "documents")), "document-statistics")
    held_out = lambda key: F.crc32(F.encode(F.col(key).cast("string"), "UTF-8")) % 3 == 1
    labels = read_corpus_table(spark, tables_dir, "labels").filter(~held_out("doc_id"))
    return score_statistics(statistics, fit_quality(training_rows(statistics, labels))).select(
        F.col("id").alias("doc_id"),
        held_out("id").alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
