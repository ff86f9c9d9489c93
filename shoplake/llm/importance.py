"""Draws documents so that the sample resembles a target collection.

Each text is reduced to hashed word runs.  A hash bucket's gain is the
logarithm of how much more often the target uses it than the corpus does, and
a document's weight is the sum of its buckets' gains, looked up in one array.
Gumbel noise on top turns "take the highest" into a draw without replacement
in proportion to the weights; the noise depends on the document's id and a
seed alone, so a draw can be repeated.  The highest are found by a distributed
radix sort, which ranks every candidate.

The gains are an array of fixed size, so they fit a broadcast for any corpus.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.common import read_corpus_table, stored, text_slices
from shoplake.llm.radix_sort import ranked
from shoplake.llm.word_hashes import text_bytes, word_starts

BUCKETS = 10_000
LONGEST_RUN = 3
# Words whose runs are hashed at once.
_WORDS_AT_ONCE = 1 << 17
# Bytes of a word from which on it is handled alone.
_LONG_WORD = 32

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
# Letters a-z, digits, and every byte of a character outside ASCII.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _crc_steps() -> np.ndarray:
    """What one more byte does to a CRC-32 whose last byte it was added to."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, steps >> 1 ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


_STEPS = _crc_steps()


def _with_byte(checks: np.ndarray, byte) -> np.ndarray:
    return _STEPS[(checks ^ byte) & 0xFF] ^ checks >> np.uint32(8)


def _with_words(checks: np.ndarray, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each running checksum continued with the bytes of its word."""
    long = np.flatnonzero(sizes > _LONG_WORD)
    whole = [zlib.crc32(data[starts[i]:starts[i] + sizes[i]], int(~checks[i])) for i in long]
    by_size = np.argsort(-sizes, kind="stable")[len(long):]
    checks, starts, sizes = checks[by_size], starts[by_size], sizes[by_size]
    # How many words have a byte at each place.
    longer = len(sizes) - np.cumsum(np.bincount(sizes))
    for place, count in enumerate(longer[longer > 0].tolist()):
        checks[:count] = _with_byte(checks[:count], data[starts[:count] + place])
    result = np.empty(len(by_size) + len(long), np.uint32)
    result[by_size] = checks
    result[long] = ~np.array(whole, np.uint32)
    return result


def run_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The buckets of all runs of 1 to ``LONGEST_RUN`` words of each text, with
    the text's number, some words at a time.

    Words are lower-cased from A to Z; a run's bucket is the CRC-32 of its
    words joined by a space, modulo ``BUCKETS``."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    inside = _IN_WORD[data]
    starts, bounds = word_starts(inside, offsets)
    # A word ends at the first byte outside words, or where its text ends.
    gaps = np.append(np.flatnonzero(~inside), len(data))
    owners = np.repeat(np.arange(len(texts)), np.diff(bounds))
    ends = np.minimum(gaps[np.searchsorted(gaps, starts)], offsets[owners + 1])
    for first in range(0, len(starts), _WORDS_AT_ONCE):
        before = max(0, first - LONGEST_RUN + 1)
        here = slice(before, first + _WORDS_AT_ONCE)
        start, size, owner = starts[here], (ends - starts)[here], owners[here]
        checks = np.full(len(start), 0xFFFFFFFF, np.uint32)
        for run in range(1, LONGEST_RUN + 1):
            checks = _with_words(checks, data, start[len(start) - len(checks):], size[len(start) - len(checks):])
            last = np.arange(len(start) - len(checks), len(start))
            whole = (owner[last] == owner[last - run + 1]) & (last >= first - before)
            yield owner[last[whole]], (~checks[whole]) % BUCKETS
            # The next word continues the run that ends before it.
            checks = _with_byte(checks[:-1], 0x20)


def bucket_counts(documents: DataFrame, text_column: str = "text") -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for part in text_slices(batches):
            for _, buckets in run_buckets(part.column("text")):
                counts += np.bincount(buckets, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], names=["bucket", "n"])

    texts = documents.select(F.col(text_column).alias("text"))
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths, with one run added to every bucket."""
    corpus_size, target_size = (float(counts.sum() + BUCKETS) for counts in (corpus, target))
    return np.array([
        math.floor(1000 * math.log((t + 1) * corpus_size / ((s + 1) * target_size)))
        for s, t in zip(corpus.astype(float).tolist(), target.astype(float).tolist())
    ])


def weighted(documents: DataFrame, gains: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, n_words, n_features, weight`` of every document."""
    gains = documents.sparkSession.sparkContext.broadcast(gains)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            features, weights = np.zeros((2, part.num_rows), np.int64)
            for owners, buckets in run_buckets(part.column("text")):
                features += np.bincount(owners, minlength=part.num_rows)
                weights += np.bincount(owners, gains.value[buckets], part.num_rows).astype(np.int64)
            words = features // LONGEST_RUN + (features > 0)  # 1, 3, 6, 9... runs
            yield pa.RecordBatch.from_arrays(
                [part.column(id_column), *map(pa.array, (words, features, weights))], names=[id_column, "n_words", "n_features", "weight"]
            )

    texts = documents.select(F.col(id_column), F.col(text_column).alias("text"))
    kind = texts.schema[id_column].dataType.simpleString()
    return texts.mapInArrow(weighed, f"`{id_column}` {kind}, n_words long, n_features long, weight long")


def gumbel_noise(key: Column, seed: int) -> Column:
    """Noise in thousandths that a key and a seed fix."""
    part = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((part + 0.5) / 4294967296)))


def draw_like_target(
    documents: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42, id_column: str = "doc_id"
) -> DataFrame:
    """``id, n_features, weight, score, rank`` for every document: ``rank``
    counts those drawn, best first, and is null for the others.

    Drawn are ``percent`` of the documents that have at least ``min_words``
    words.  Equal scores rank the smaller id first; ids are integers.  A null
    or empty text has the weight 0.  A document without an id has no score and
    is never drawn; rows that repeat an id are separate candidates.  With an
    empty target every bucket of the corpus counts against a document.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    scored = stored(
        weighted(documents, gains, id_column).withColumn("score", F.col("weight") + gumbel_noise(F.col(id_column), seed)), "importance-scores"
    )
    candidate = F.col("score").isNotNull() & (F.col("n_words") >= min_words)
    drawn = scored.filter(candidate).count() * percent // 100
    places = ranked(scored.filter(candidate).withColumn("descending", -F.col("score")), ["descending", id_column])
    columns = [id_column, "n_features", "weight", "score"]
    return places.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")).unionByName(
        scored.filter(~candidate).select(*columns, F.lit(None).cast("long").alias("rank"))
    )


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's weight towards the benchmark's texts, and the rank of
    the five percent drawn by it."""
    return draw_like_target(read_corpus_table(spark, tables_dir, "documents"), read_corpus_table(spark, tables_dir, "benchmark"))
