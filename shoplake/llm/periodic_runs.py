"""Finds stretches of text that repeat a unit over and over, and keeps one unit.

A run is a stretch of words with a period: words that far apart are equal.
Inside a run, a block of words as long as the period or longer next occurs
exactly one period later, so it is enough to ask for some blocks where they
occur next:

* Suffixes are sorted by doubling, which names equal stretches of 1, 2, 4, 8...
  words alike.  Two names describe a block of any length, and its occurrences
  are neighbours in the suffix array.
* A wavelet tree over the suffix array finds, for all blocks at once, the first
  occurrence behind a block's own within the neighbouring window.
* The distance is a candidate period.  The names then tell how far it reaches to
  both sides, by doubling steps.

Only stretches that repeat inside one document take part, so ordinary prose
costs little more than its sorting.  Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import text_slices
from shoplake.llm.word_hashes import hash_words, mix, text_bytes

LEAST_WORDS = 24
LEAST_REPEATS = 3
# Level of the names of eight words, the shortest block that is looked up.
_BLOCK_LEVEL = 3


def stretch_names(words: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Names of the 1, 2, 4, 8... words from each position, until all differ,
    and the positions whose eight words occur again.

    A name is the number of suffixes that sort before all those with it, so the
    last level holds each suffix's place in the suffix array."""
    order = np.argsort(words, kind="stable")
    fresh = np.append(True, np.diff(words[order]) != 0)
    names = np.empty(len(words), np.int32)
    names[order] = np.maximum.accumulate(np.where(fresh, np.arange(len(words)), 0))
    levels, repeated, width = [names], np.empty(0, np.int64), 1
    shared = order[~(fresh & np.append(fresh[1:], True))]
    while len(shared):
        if len(levels) == _BLOCK_LEVEL + 1:
            repeated = np.sort(shared)
        behind = shared + width
        second = np.where(behind < len(names), names[np.minimum(behind, len(names) - 1)], -1)
        keys = names[shared].astype(np.int64) << 32 | (second + 1)
        order = np.argsort(keys, kind="stable")
        shared, keys = shared[order], keys[order]
        places = np.arange(len(shared))
        fresh = np.append(True, keys[1:] != keys[:-1])
        group = np.maximum.accumulate(np.where(np.append(True, np.diff(keys >> 32) != 0), places, 0))
        refined = names.copy()
        refined[shared] += (np.maximum.accumulate(np.where(fresh, places, 0)) - group).astype(np.int32)
        levels.append(refined)
        names, width = refined, 2 * width
        shared = shared[~(fresh & np.append(fresh[1:], True))]
    return levels, repeated


class WaveletTree:
    """Finds the next larger value within ranges of an array that holds each
    number from 0 to its size once."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in range(max(1, int(len(values)).bit_length()) - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            zeros_before = np.append(0, np.cumsum(~ones))
            self.levels.append((bit, zeros_before))
            values = np.concatenate([values[~ones], values[ones]])

    def _step(self, zeros_before: np.ndarray, edge: np.ndarray, right: np.ndarray) -> np.ndarray:
        """An edge of a range one level down, in the half of ones or zeros."""
        zeros = zeros_before[edge]
        return np.where(right, zeros_before[-1] + edge - zeros, zeros)

    def next_larger(self, start: np.ndarray, end: np.ndarray, value: np.ndarray) -> np.ndarray:
        """For each range, its smallest number above ``value``, or -1."""
        low, high = start, end
        smaller = np.zeros(len(start), np.int64)
        for bit, zeros_before in self.levels:
            one = (value + 1 >> bit & 1).astype(bool)
            smaller += np.where(one, zeros_before[high] - zeros_before[low], 0)
            low, high = self._step(zeros_before, low, one), self._step(zeros_before, high, one)
        found = np.zeros(len(start), np.int64)
        missing = smaller == end - start
        wanted = np.where(missing, 0, smaller)
        low, high = start, end
        for bit, zeros_before in self.levels:
            zeros = zeros_before[high] - zeros_before[low]
            one = wanted >= zeros
            wanted = wanted - np.where(one, zeros, 0)
            found |= one.astype(np.int64) << bit
            low, high = self._step(zeros_before, low, one), self._step(zeros_before, high, one)
        return np.where(missing, -1, found)


def _blocks() -> Iterator[tuple[int, int]]:
    """Step and length of the blocks to look up.

    Every run with three periods holds one that starts at a multiple of the step,
    is as long as the period, and has its next occurrence inside the run too."""
    yield 8, 8
    step = 4
    while True:
        yield step, 3 * step
        yield step, 4 * step
        step *= 2


def _reach(levels: list[np.ndarray], one: np.ndarray, other: np.ndarray, forward: bool) -> np.ndarray:
    """How many words are equal from both positions on, or before both."""
    reach, size = np.zeros(len(one), np.int64), len(levels[0])
    for level in range(len(levels) - 1, -1, -1):
        width = 1 << level
        a, b = (side + reach if forward else side - reach - width for side in (one, other))
        inside = (a >= 0) & (b + width <= size)
        equal = levels[level][np.where(inside, a, 0)] == levels[level][np.where(inside, b, 0)]
        reach += np.where(inside & equal, width, 0)
    return reach


def find_runs(words: np.ndarray) -> np.ndarray:
    """Rows of start, length and period, by start and period, of all maximal
    stretches with at least ``LEAST_WORDS`` words and ``LEAST_REPEATS`` times
    their smallest period."""
    levels, repeated = stretch_names(words) if len(words) else ([], np.empty(0, np.int64))
    if not len(repeated):
        return np.empty((0, 3), np.int64)
    # The suffix array of the repeated stretches, as numbers in ``repeated``.
    suffixes = np.argsort(levels[-1][repeated])
    place = np.empty(len(suffixes), np.int64)
    place[suffixes] = np.arange(len(suffixes))
    positions = repeated[suffixes]
    tree = WaveletTree(suffixes)
    found = []
    for step, length in _blocks():
        level = length.bit_length() - 1
        if level >= len(levels):
            break
        last = positions + length - (1 << level)
        whole = positions + length <= len(words)
        first_name, last_name = levels[level][positions], levels[level][np.where(whole, last, 0)]
        same = (first_name[1:] == first_name[:-1]) & (last_name[1:] == last_name[:-1]) & whole[1:] & whole[:-1]
        borders = np.flatnonzero(np.concatenate([[True], ~same, [True]]))
        aligned = np.flatnonzero(repeated % step == 0)
        group = np.searchsorted(borders, place[aligned], "right") - 1
        several = borders[group + 1] - borders[group] > 1
        aligned, group = aligned[several], group[several]
        following = tree.next_larger(borders[group], borders[group + 1], aligned)
        aligned, following = aligned[following >= 0], following[following >= 0]
        start, period = repeated[aligned], repeated[following] - repeated[aligned]
        found.append(np.stack([start, period])[:, period <= length])
    start, period = np.concatenate(found, axis=1)
    before = _reach(levels, start, start + period, forward=False)
    after = _reach(levels, start, start + period, forward=True)
    runs = np.stack([start - before, before + period + after, period], axis=1)
    return np.unique(runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)], axis=0)


def collapse_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, runs array<struct<start, length, period>>, collapsed`` for every
    row of ``documents``.

    ``runs`` are the text's periodic stretches in words counted from 0, by start
    and period.  ``collapsed`` is the text without the words that any run holds
    behind its first period, joined by single spaces; words are separated by
    ASCII white space.  A null text counts as empty.  Other columns, repeated
    rows and missing ids do not matter.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words, bounds = hash_words(part.column("text"))
            owners = np.repeat(np.arange(part.num_rows, dtype=np.uint64), np.diff(bounds))
            # Words of different documents never equal each other.
            runs = find_runs(mix(words + mix(owners)))
            start, length, period = runs.T
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            dropped = np.cumsum(change) > 0
            firsts = np.searchsorted(start, bounds)
            data, offsets = text_bytes(part.column("text"))
            kept = []
            for row in range(part.num_rows):
                own = data[offsets[row]:offsets[row + 1]].tobytes().split()
                if firsts[row] < firsts[row + 1]:
                    own = [word for word, gone in zip(own, dropped[bounds[row]:bounds[row + 1]].tolist()) if not gone]
                kept.append(b" ".join(own))
            origin = np.repeat(bounds[:-1], np.diff(firsts))
            columns = [pa.array(column) for column in (start - origin, length, period)]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(run_type))),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                ],
                names=[id_column, "runs", "collapsed"],
            )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(collapsed, f"`{id_column}` {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(documents: DataFrame) -> DataFrame:
    """The number of runs of each document, the one with most repeats, and
    digests of all runs and of the collapsed text, for comparing two versions
    of a corpus."""
    found = collapse_runs(documents)
    # The most repeats first, then the earliest, then the shortest period.
    best = F.array_min(F.transform("runs", lambda run: F.struct(
        (-run["length"] / run["period"]).alias("repeats"), run["start"].alias("start"), run["period"].alias("period"), run["length"].alias("length")
    )))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select("doc_id", "runs", "collapsed", best.alias("best")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"best.{name}").alias(name) for name in ("start", "length", "period")),
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
