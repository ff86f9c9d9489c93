"""Packing against one document at a time, and its encoder against the
tokenizers library.  All texts are made up."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from shoplake.llm.bpe import default_vocabulary
from shoplake.llm.packing import RoomTree, best_fit_decreasing, pack_documents


def plain_best_fit(lengths, size):
    """The room left in each sequence when documents come one by one."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [room for room in rooms if room >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else size) - length)
    return sorted(rooms)


def test_plan_is_that_of_single_documents():
    chance = random.Random(2)
    for _ in range(150):
        size = chance.choice([1, 2, 10, 37, 64])
        lengths = chance.choices(range(1, size + 1), k=chance.randint(0, 120)) + [chance.randint(1, size)] * chance.randint(0, 60)
        held, taken = defaultdict(list), Counter()
        for length, first, sequence, offset, count in best_fit_decreasing(Counter(lengths), size).tolist():
            assert first == taken[length]
            taken[length] += count
            for i in range(count):
                held[sequence + i].append((offset, length))
        assert taken == Counter(lengths) and set(held) == set(range(len(held)))
        rooms = []
        for pieces in held.values():
            end = 0
            for offset, length in sorted(pieces):
                assert offset == end
                end += length
            rooms.append(size - end)
        assert sorted(rooms) == plain_best_fit(lengths, size)


def test_tightest_room():
    for most in (1, 5, 8, 31):
        tree = RoomTree(most)
        assert all(tree.tightest(length) is None for length in range(most + 1))
        marked = set(range(0, most + 1, 3))
        for room in marked:
            tree.mark(room, True)
        for length in range(most + 1):
            assert tree.tightest(length) == min((room for room in marked if room >= length), default=None)


def test_documents_are_packed_whole(spark):
    chance = random.Random(6)
    words = ["The", "don't", "I'LL", "x-1,234.", "straße", "ΣΑΣ", "été", "a\x1cb", "İ", "<|endoftext|>", "<|ENDOFTEXT|>", "語語", "Ᲊ", "²", "_a_"]
    texts = [chance.choice([" ", "\n ", " "]).join(chance.choices(words, k=chance.randint(0, 40))) for _ in range(300)]
    texts += [None, "", " \n", "word " * 9000, "w" * 3000, *texts[:40]]
    documents = spark.createDataFrame([(None if i == 5 else i, text, i) for i, text in enumerate(texts)], "doc_id long, text string, length long")
    library = Tokenizer.from_file(default_vocabulary())
    held, found = defaultdict(list), defaultdict(list)
    for row in pack_documents(documents.repartition(4), size=128).collect():
        held[row["sequence_id"]].append((row["offset"], row["length"]))
        found[row["doc_id"]].append((row["piece"], row["start"], row["token_ids"]))
        assert row["ids_crc32"] == zlib.crc32(np.array(row["token_ids"], "<u4").tobytes()) and row["length"] == len(row["token_ids"])
    for doc_id, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert sorted(found[None if doc_id == 5 else doc_id]) == [(i, start, ids[start:start + 128]) for i, start in enumerate(range(0, len(ids), 128))]
    for pieces in held.values():
        assert [offset for offset, _ in sorted(pieces)] == np.cumsum([0, *(length for _, length in sorted(pieces))])[:-1].tolist()
        assert sum(length for _, length in pieces) <= 128
    lengths = [length for pieces in held.values() for _, length in pieces]
    assert len(held) == len(plain_best_fit(lengths, 128)) and sorted(held) == list(range(len(held)))
    assert pack_documents(documents.limit(0)).count() == 0
