"""Runs against a search of every period at every position.  All texts are
made up."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from shoplake.llm.periodic_runs import WaveletTree, collapse_runs, find_runs, run_report


def all_runs(words):
    runs = set()
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                length = end - start
                if length >= max(24, 3 * period) and not any(
                    all(words[i] == words[i + p] for i in range(start, end - p)) for p in range(1, period)
                ):
                    runs.add((start, length, period))
                start = end - period + 1
    return sorted(runs)


def samples():
    chance = random.Random(8)
    for _ in range(250):
        words = chance.choices("abcdefgh"[:chance.randint(1, 8)], k=chance.randint(0, 90))
        for _ in range(chance.randint(0, 3)):
            unit = chance.choices("abcdefgh", k=chance.randint(1, 20))
            words += unit * chance.randint(1, 9) + unit[:chance.randrange(len(unit))]
        for _ in range(chance.randint(0, 2)):
            if words:
                words[chance.randrange(len(words))] = "x"
        yield words


def test_runs_equal_a_search_of_all_periods():
    total = 0
    for words in samples():
        found = [tuple(row) for row in find_runs(np.array([ord(word) for word in words], np.uint64)).tolist()]
        assert found == all_runs(words), words
        total += len(found)
    assert total > 200


def test_next_larger_value_in_a_range():
    chance = np.random.default_rng(1)
    for size in (1, 2, 7, 64, 300):
        values = chance.permutation(size)
        start = chance.integers(0, size, 200)
        end = chance.integers(start, size + 1)
        above = chance.integers(0, size, 200)
        expected = [min((v for v in values[a:b] if v > x), default=-1) for a, b, x in zip(start, end, above)]
        assert WaveletTree(values).next_larger(start, end, above).tolist() == expected


def test_documents_keep_one_unit(spark):
    texts = [" ".join(words) for words in samples()]
    texts += [None, "", " \t\n", "é " * 30, "\x85 a b " * 20, " ".join(f"w{i}" for i in range(200_000)), "la " * 100_000] + texts[:9]
    rows = [(None if i % 50 == 7 else i, text, i) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs long").repartition(3)
    found = {row["doc_id"]: row for row in collapse_runs(documents).collect() if row["doc_id"] is not None}
    for doc_id, text, _ in rows:
        words = (text or "").encode().split()
        if doc_id is None or len(words) > 1000:
            continue
        runs = all_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(run) for run in found[doc_id]["runs"]] == runs
        assert found[doc_id]["collapsed"].encode() == b" ".join(word for i, word in enumerate(words) if i not in gone)
    assert found[texts.index("la " * 100_000)]["collapsed"] == "la"
    assert found[texts.index("la " * 100_000) - 1]["runs"] == []
    assert collapse_runs(documents.limit(0)).count() == 0


def test_report_names_the_run_with_most_repeats(spark):
    text = "a b " * 12 + "x " + "c d e f g " * 5 + "y " + "h i " * 12
    rows = run_report(spark.createDataFrame([(1, text), (2, "none")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(rows[0])[:6] == (1, 3, 0, 24, 2, 12000)
    assert rows[0]["runs_sha256"] == hashlib.sha256(b"0,24,2\n25,25,5\n51,24,2\n").hexdigest()
    assert rows[0]["collapsed_sha256"] == hashlib.sha256(b"a b x c d e f g y h i").hexdigest()
    assert tuple(rows[1])[:7] == (2, 0, None, None, None, None, hashlib.sha256(b"").hexdigest())
