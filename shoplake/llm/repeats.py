"""Removes long passages that another document already has, by recompression.

A document's words are renamed in rounds: first runs of one word, then pairs
of neighbours, become one symbol each.  A symbol's name is a hash of what it
stands for, and which pairs join depends on the two names alone, so equal
passages get equal symbols wherever they stand, but for a few at their edges.
As names need no dictionary, every task names alike and a round moves no data.

For each symbol the range of words that decided it is known.  A window of
words is represented by the highest symbol decided inside it, a choice that
its own words fix.  Only windows whose symbol two documents share are
compared in full, which spares most of a corpus that comparison.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.common import read_corpus_table, stored, text_slices
from shoplake.llm.word_hashes import hash_words, mix

WINDOW_WORDS = 50
ROUNDS = 8

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _named(values: np.ndarray, real: np.ndarray) -> np.ndarray:
    """Names of symbols: never 0, which stands for the border of two texts."""
    names = np.where(real, mix(values), 0)
    names[(names == 0) & real] = 1
    return names


def window_symbols(names: np.ndarray, width: int, rounds: int = ROUNDS) -> np.ndarray:
    """The symbol that represents the window of ``width`` words from each
    position of ``names``, in which 0 separates texts.  Windows that reach
    over a separator or the end have no meaning."""
    # What comes before the first word is as open as what comes before others.
    names = np.insert(names, 0, 0)
    positions = np.arange(len(names))
    chosen = names.copy()

    def represent(symbols: np.ndarray, first: np.ndarray, last: np.ndarray) -> bool:
        """Let windows choose the leftmost of these symbols decided inside."""
        before = np.concatenate([[0], np.cumsum(np.bincount(first, minlength=len(names)))])[:len(names)]
        leftmost = np.minimum(before, len(symbols) - 1)
        inside = (first[leftmost] >= positions) & (last[leftmost] < positions + width) & (symbols[leftmost] != 0)
        chosen[inside] = symbols[leftmost[inside]]
        return bool(inside.any())

    # Runs of one word.  That a run ends is decided by the words beside it.
    begins = np.ones(len(names), bool)
    begins[1:] = (names[1:] != names[:-1]) | (names[1:] == 0)
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(names))
    real = names[starts] != 0
    symbols = _named(names[starts] + (ends - starts).astype(np.uint64) * _ODD, real)
    first = np.where(real, np.maximum(starts - 1, 0), starts)
    last = np.where(real, ends, starts)
    represent(symbols, first, last)

    for level in range(1, rounds + 1):
        # A pair joins when its left name has one kind of hash and its right
        # name the other.  A symbol left alone was decided by one neighbour.
        left = mix(symbols + np.uint64(level)) >> np.uint64(63) == 1
        real = symbols != 0
        joins = np.zeros(len(symbols), bool)
        joins[:-1] = left[:-1] & ~left[1:] & real[:-1] & real[1:]
        joined = np.append(False, joins[:-1])
        following, next_last = np.append(symbols[1:], np.uint64(0)), np.append(last[1:], len(names))
        previous_first = np.append(0, first[:-1])
        symbols = np.where(joins, _named(mix(symbols + np.uint64(level)) * _ODD + following, joins), symbols)[~joined]
        last = np.where(left & real, next_last, last)[~joined]
        first = np.where(~left & real, previous_first, first)[~joined]
        if not represent(symbols, first, last):
            break
    return chosen[1:]


def _windows(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each text of at least ``width`` words: its row, its words' hashes
    and the representing symbol of each of its windows."""
    words, bounds = hash_words(texts)
    if not len(words):
        return
    symbols = window_symbols(np.insert(words, bounds[1:], 0), width)
    for row, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        if end - start >= width:
            yield row, words[start:end], symbols[start + row:end + row - width + 1]


_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each window's whole word sequence: the difference of two
    prefix sums, brought to a common power."""
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(words), _ODD)]), dtype=np.uint64)
        inverses = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(words) - width, _INVERSE)]), dtype=np.uint64)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(words * powers[:-1], dtype=np.uint64)])
        return mix((sums[width:] - sums[:-width]) * inverses)


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    values = np.concatenate(rows).view(np.int64) if rows else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def _profiles(texts: DataFrame, width: int) -> DataFrame:
    """``id, n_words, words`` (a digest of the word sequence) ``, symbols``."""
    def profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            column = part.column("text")
            sequences = [(text or "").encode().split() for text in column.to_pylist()]
            symbols = [np.empty(0, np.uint64)] * len(sequences)
            for row, _, found in _windows(column, width):
                symbols[row] = np.unique(found)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array(map(len, sequences), pa.int64()),
                    pa.array([hashlib.sha256(b" ".join(words)).digest() for words in sequences], pa.binary()),
                    _lists(symbols),
                ],
                names=["id", "n_words", "words", "symbols"],
            )

    return texts.mapInArrow(profiled, f"id {texts.schema['id'].dataType.simpleString()}, n_words long, words binary, symbols array<long>")


def _suspect_windows(texts: DataFrame, width: int) -> DataFrame:
    """``id, windows``: hashes of the windows that a shared symbol represents."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            shared, rows, found = part.column("symbols"), [], []
            for row, words, symbols in _windows(part.column("text"), width):
                alike = np.isin(symbols, shared[row].values.to_numpy().view(np.uint64))
                rows.append(row)
                found.append(np.unique(window_hashes(words, width)[alike]))
            yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(rows, pa.int32())), _lists(found)], names=["id", "windows"])

    return texts.mapInArrow(hashed, f"id {texts.schema['id'].dataType.simpleString()}, windows array<long>")


def _cut(texts: DataFrame, width: int) -> DataFrame:
    """``id, n_removed, text`` without the words of the windows in ``repeated``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            repeated, removed, kept = part.column("repeated"), [], []
            column = part.column("text")
            words, bounds = hash_words(column)
            for row, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                hits = np.isin(window_hashes(words[start:end], width), repeated[row].values.to_numpy().view(np.uint64))
                edges = np.zeros(end - start + 1, np.int64)
                edges[:len(hits)] += hits
                edges[width:] -= hits
                stays = np.cumsum(edges[:-1]) == 0
                removed.append(int(np.count_nonzero(~stays)))
                sequence = column[row].as_py().encode().split()
                kept.append(b" ".join([sequence[i] for i in np.flatnonzero(stays).tolist()]).decode())
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], names=["id", "n_removed", "text"]
            )

    return texts.mapInArrow(cut, f"id {texts.schema['id'].dataType.simpleString()}, n_removed long, text string")


def cut_repeats(
    documents: DataFrame, width: int = WINDOW_WORDS, id_column: str = "doc_id", text_column: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Find every window of ``width`` words that also starts in a document
    with a smaller id, and remove the words it covers.

    Returns ``id, n_words, words`` for every document, where ``words`` is the
    SHA-256 digest of its words joined by a space, and ``id, n_removed, text``
    for those that lose words.  What is left of a text is joined by single
    spaces.  All windows are judged on the input.  Null and empty texts, and
    texts of fewer words, lose nothing.  Ids must be unique and not null;
    other columns are ignored.

    Windows are compared by 64-bit hashes of their word sequences.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    profiles = stored(_profiles(texts, width), "repeat-profiles")
    # A whole text that a smaller id has too goes without looking inside.
    originals = stored(
        profiles.filter(F.col("n_words") >= width).groupBy("words").agg(F.min("id").alias("original"), F.count("*").alias("n"))
        .filter("n > 1").select("words", "original"),
        "repeat-originals",
    )
    matched = profiles.join(originals, "words", "left")
    copies = matched.filter(F.col("original") < F.col("id")).select("id", F.col("n_words").alias("n_removed"), F.lit("").alias("text"))
    symbols = matched.filter(~F.coalesce(F.col("original") < F.col("id"), F.lit(False))).select("id", F.explode("symbols").alias("symbol"))
    shared = stored(
        symbols.groupBy("symbol").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last").select("symbol"),
        "repeat-symbols",
    )
    suspects = symbols.join(shared, "symbol", "left_semi").groupBy("id").agg(F.collect_list("symbol").alias("symbols"))
    suspect_texts = stored(texts.join(suspects, "id"), "repeat-texts")
    windows = stored(_suspect_windows(suspect_texts, width), "repeat-windows").select("id", F.explode("windows").alias("window"))
    firsts = stored(
        windows.groupBy("window").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last").select("window", "first"),
        "repeat-firsts",
    )
    repeated = windows.join(firsts, "window").filter(F.col("first") < F.col("id")).groupBy("id").agg(F.collect_list("window").alias("repeated"))
    cuts = _cut(suspect_texts.select("id", "text").join(repeated, "id"), width)
    return profiles.select("id", "n_words", "words"), cuts.unionByName(copies)


def remove_repeats(documents: DataFrame, width: int = WINDOW_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with its own columns, repeated passages cut from the text."""
    _, cuts = cut_repeats(documents, width, id_column, text_column)
    return (
        documents.alias("document")
        .join(cuts.alias("cut"), F.col(f"document.{id_column}") == F.col("cut.id"), "left")
        .select(*[
            F.coalesce("cut.text", f"document.{name}").alias(name) if name == text_column else F.col(f"document.`{name}`")
            for name in documents.columns
        ])
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from every document, and a digest of those that stay."""
    profiles, cuts = cut_repeats(read_corpus_table(spark, tables_dir, "documents"))
    return profiles.join(cuts, "id", "left").select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce(F.sha2("text", 256), F.lower(F.hex("words"))).alias("kept_sha256"),
    )
