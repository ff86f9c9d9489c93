"""The per-document reports of the corpus operators, column by column against
plain Python versions, over small tables written to a scratch folder.  All
texts, names, numbers and addresses are made up and mixed at random."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tempfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplake.llm import bpe, decontamination, exact_dedup, near_dedup, personal_data, repeats, token_files, url_filter

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PERSONAL = [
    "a.b@mail.example.com", "x@y", "é@ex.org.", "a@b.c@d.e", "10.0.0.255", "10.0.0.256", "1.2.3.4.5", "4111 1111 1111 1111",
    "4111-1111-1111-1112", "+1 (555) 010-9999", "+12", "+1234567890123456", "0000 0000 0000", "٤.3.2.1",
]
URLS = [
    None, "", "no host", "://", "http://Example.ORG/en/12?q", "http://a.example.org/es/x", "http://example.org/es", "http://notexample.org/es/",
    "https://shop.com/de/1", "https://com/fr/#x", "https://shop.com/DE/", "ftp://example.org/en/1", "http://É.com/de/", "x://y.com?/de/", "http://a.org#/en/1://b",
]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lowered(text: str) -> str:
    return re.sub("[A-Z]+", lambda match: match.group().lower(), text)


def made_texts() -> tuple[list[str | None], list[str | None]]:
    """Documents of passages, phrases and personal data in any order, some of
    them copies with a few changes; and benchmark items."""
    chance = random.Random(11)
    word = lambda: "".join(chance.choices("abAéΣñ", k=chance.randint(1, 5)))
    passages = [" ".join(word() for _ in range(chance.choice([9, 12, 49, 50, 51, 120]))) for _ in range(12)]
    items = [" ".join(p.split()[chance.randrange(5):][:chance.choice([4, 10, 14])]) for p in passages] + [None, "", "--", "Ab, ab", passages[0]]
    texts: list[str | None] = [None, "", " \n", "ab", "\x1c", "ab AB\u2028ab", "aa " * 170, "x" * 40_000]
    while len(texts) < 130:
        if chance.random() < 0.4:
            words = re.split(r"(\s)", chance.choice(texts) or "")
            for _ in range(chance.randint(0, 4)):
                words[chance.randrange(len(words))] = chance.choice([word(), " ", "\t\n"])
            texts.append("".join(words))
        else:
            parts = [chance.choice([chance.choice(passages), chance.choice(PERSONAL), word(), word()]) for _ in range(chance.randint(1, 7))]
            texts.append("".join(part + chance.choice([" ", "  ", "\n", "\x0b", "\u00a0", ", ", "-"]) for part in parts))
    return texts, items


@pytest.fixture(scope="module")
def corpus(spark):
    """The tables' folder, the documents by id in ascending order, and the items."""
    texts, items = made_texts()
    ids = random.Random(5).sample(range(10_000), len(texts))
    folder = tempfile.mkdtemp(prefix="shoplake-corpus-")
    tables = {
        "documents": ([*zip(ids, texts)], "doc_id long, text string"),
        "benchmark": ([*enumerate(items, 5)], "item_id long, text string"),
        "pages": ([*enumerate(URLS)], "page_id long, url string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder, {i: text or "" for i, text in sorted(zip(ids, texts))}, {str(i): text or "" for i, text in enumerate(items, 5)}


def rows_of(found, key: str, columns: str) -> dict:
    rows = [tuple(row) for row in found.select(key, *columns.split()).collect()]
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1:] for row in rows}


def luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(n - 9 * (n > 9) for n in doubled) % 10 == 0


def test_personal_data_report(spark, corpus):
    folder, texts, _ = corpus
    digits = lambda span: re.sub("[^0-9]", "", span)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda span: True),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda span: all(int(part) <= 255 for part in span.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda span: 12 <= len(digits(span)) <= 19 and luhn(digits(span))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda span: 9 <= len(digits(span)) <= 15),
    }
    expected = {}
    for i, text in texts.items():
        spans = [(m.start(), n, kind, m.end()) for n, (kind, (p, valid)) in enumerate(kinds.items()) for m in re.finditer(p, text) if valid(m.group())]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        expected[i] = (*[sum(span[2] == kind for span in spans) for kind in kinds], sha(listed))
    assert sum(map(sum, (row[:4] for row in expected.values()))) > 50
    assert rows_of(personal_data.documents_personal_data(spark, folder), "doc_id", "n_email n_ip n_card n_phone base_sha256") == expected


def test_contamination_report(spark, corpus):
    folder, texts, items = corpus
    windows: dict[tuple, set] = {}
    for item, text in items.items():
        words = LETTERS.findall(lowered(text))
        for start in range(max(len(words) - 9, 1) if words else 0):
            windows.setdefault(tuple(words[start:start + 10]), set()).add(item)
    expected = {}
    for i, text in texts.items():
        words, hit, found = LETTERS.findall(lowered(text)), set(), set()
        for size in {len(window) for window in windows}:
            for start in range(len(words) - size + 1):
                if of_items := windows.get(tuple(words[start:start + size])):
                    hit.update(range(start, start + size))
                    found |= of_items
        expected[i] = (len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit))
    assert 20 < sum(row[4] for row in expected.values()) < len(texts)
    assert rows_of(decontamination.contaminated_documents(spark, folder), "doc_id", "n_words n_hit n_items items_sha256 contaminated") == expected


def test_near_copy_report(spark, corpus):
    folder, texts, _ = corpus
    sets = {}
    for i, text in texts.items():
        words = WORDS.findall(lowered(text))
        sets[i] = {tuple(words[start:start + 3]) for start in range(max(len(words) - 2, 1))} if words else set()
    smallest = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and smallest[a] != smallest[b]:
                low, high = sorted((smallest[a], smallest[b]))
                smallest = {i: low if c == high else c for i, c in smallest.items()}
    assert 20 < len(set(smallest.values())) < len(texts) - 20
    expected = {i: (len(sets[i]), c, c == i) for i, c in smallest.items()}
    assert rows_of(near_dedup.near_duplicate_documents(spark, folder), "doc_id", "n_shingles component_id kept") == expected


def test_exact_copy_report(spark, corpus):
    folder, texts, _ = corpus
    groups: dict[str, list[int]] = {}
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", text) for i, text in texts.items()}
    for i, text in normal.items():
        groups.setdefault(text, []).append(i)
    assert len(groups) < len(texts) - 5
    expected = {i: (groups[t][0], len(groups[t]), groups[t][0] == i, sha(t)) for i, t in normal.items()}
    assert rows_of(exact_dedup.document_copies(spark, folder), "doc_id", "keep_id group_size kept text_sha256") == expected


def test_repeated_passage_report(spark, corpus):
    folder, texts, _ = corpus
    first: dict[tuple, int] = {}
    expected = {}
    for i, text in texts.items():
        words, gone = WORDS.findall(text), set()
        for start in range(len(words) - 49):
            if first.setdefault(tuple(words[start:start + 50]), i) != i:
                gone.update(range(start, start + 50))
        expected[i] = (len(words), len(gone), sha(" ".join(word for place, word in enumerate(words) if place not in gone)))
    assert sum(row[1] > 0 for row in expected.values()) > 20
    assert rows_of(repeats.documents_without_repeats(spark, folder), "doc_id", "n_words n_removed kept_sha256") == expected


def test_encoding_report(spark, corpus):
    folder, texts, _ = corpus
    library = Tokenizer.from_file(bpe.default_vocabulary())
    expected = {}
    for i, text in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        expected[i] = (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False)))
    assert rows_of(bpe.encoded_documents(spark, folder), "doc_id", "n_tokens ids_sha256 decoded_sha256") == expected


def test_token_file_report(spark, corpus):
    """Writes the token files and reads them back."""
    folder, texts, _ = corpus
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected, start = {}, 0
    for i, text in texts.items():
        ids = [*library.encode(text, add_special_tokens=False).ids, 2]
        expected[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert rows_of(token_files.tokenized_documents(spark, folder), "doc_id", "start n_tokens ids_crc32") == expected


def test_page_report(spark, corpus):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]
    expected = {}
    for page, url in enumerate(URLS):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = lowered(host)
        fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        rule = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
        expected[page] = (host, path, rule and rule[0] + rule[1], rule[2] if rule else "allow")
    assert rows_of(url_filter.judged_pages(spark, corpus[0]), "page_id", "host path rule verdict") == expected
