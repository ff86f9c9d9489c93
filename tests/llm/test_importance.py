"""The draw by importance against a plain version, and the sort it rests on.
All texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from shoplake.llm.importance import draw_like_target
from shoplake.llm.radix_sort import ranked

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
SCHEMA = "doc_id long, text string, weight string, place long"


def features(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), Counter(zlib.crc32(run.encode()) % 10_000 for run in runs)


def plain_draw(documents, target, percent):
    corpus, wanted = Counter(), Counter()
    for _, text in documents:
        corpus += features(text)[1]
    for text in target:
        wanted += features(text)[1]
    s, t = corpus.total() + 10_000, wanted.total() + 10_000
    rows = []
    for doc_id, text in documents:
        n_words, found = features(text)
        weight = sum(n * math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b, n in found.items())
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, found.total(), weight, score, n_words))
    best = sorted((-score, doc_id) for doc_id, _, _, score, n in rows if n >= 20)
    ranks = {doc_id: rank for rank, (_, doc_id) in enumerate(best[:len(best) * percent // 100], 1)}
    return {(*row[:4], ranks.get(row[0])) for row in rows}


def corpus():
    chance = random.Random(11)
    vocabulary = ["".join(chance.choices("abcXYZé12", k=chance.randint(1, 8))) for _ in range(300)]
    texts = [" ".join(chance.choices(vocabulary, k=chance.randint(0, 60))) for _ in range(200)]
    odd = [None, "", " .,\n", "one", "Two-words", "x" * 5000 + " " + "語" * 40 + " y", " ".join(chance.choices(vocabulary, k=140_000))]
    texts += odd + texts[:30]
    return [(7 * i, text) for i, text in enumerate(texts)], [" ".join(vocabulary[:40]), "", None, texts[3]]


def test_draw_equals_a_plain_version(spark):
    documents, target = corpus()
    found = draw_like_target(
        spark.createDataFrame([(i, text, "w", 3) for i, text in documents], SCHEMA).repartition(5),
        spark.createDataFrame([(text,) for text in target], "text string"),
        percent=20,
    )
    assert {tuple(row) for row in found.collect()} == plain_draw(documents, target, 20)


def test_documents_without_id_and_empty_tables(spark):
    texts = "a b c d e f g h i j k l m n o p q r s t u"
    documents = spark.createDataFrame([(None, texts, None, None), (1, texts, None, None), (1, texts, None, None)], SCHEMA)
    nothing = documents.limit(0)
    rows = draw_like_target(documents, nothing, percent=100).collect()
    assert sorted((r["doc_id"] or 0, r["rank"] or 0, r["score"] is None) for r in rows) == [(0, 0, True), (1, 1, False), (1, 2, False)]
    assert draw_like_target(nothing, documents).count() == 0


def test_ranks_follow_all_keys(spark):
    chance = random.Random(3)
    values = [(chance.choice([5, 5, -(2**40), 2**45 + chance.randrange(9)]), i * 70_001) for i in range(3000)]
    chance.shuffle(values)
    rows = ranked(spark.createDataFrame(values, "a long, b long").repartition(7), ["a", "b"]).collect()
    assert [(r["a"], r["b"]) for r in sorted(rows, key=lambda r: r["rank"])] == sorted(values)
    assert sorted(r["rank"] for r in rows) == list(range(1, 3001))
    assert [r["rank"] for r in ranked(spark.createDataFrame([(4,)], "a long"), ["a"]).collect()] == [1]
