"""Byte-pair encoding and decoding with a public tokenizer's vocabulary.

A word's symbols form a doubly linked list.  A priority queue holds the merge
rank of each adjacent pair; the best pair merges, its neighbours enter the
queue anew, and entries whose pair has changed since are skipped.  Decoding
concatenates vocabulary strings.

The vocabulary file is read on the Spark driver and broadcast: it has a fixed
size of a few megabytes, whatever the corpus.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from shoplake.llm.common import WHITE_SPACE, has_newer_characters, read_corpus_table, text_slices

VOCABULARY_FILE = "word_bpe_49k.json"

# Words, and the pieces they split into, whose ids a worker remembers before
# it starts afresh.
REMEMBERED_WORDS = 250_000
REMEMBERED_PIECES = 700_000

# Control characters that str.split() takes for white space and the split
# pattern does not.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_WORDS = re.compile(f"[^{WHITE_SPACE}]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    itself for the visible Latin-1 characters, else the next one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for a lower-casing BPE vocabulary with word ends."""

    def __init__(self, definition: dict):
        model = definition["model"]
        vocabulary = model["vocab"]
        self.end = model["end_of_word_suffix"]
        pattern = definition["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(pattern)
        # For characters newer than Python's tables, those of the tokenizers library count.
        self.normal_newer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self.split_newer = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        self.special = {token["content"]: token["id"] for token in definition["added_tokens"]}
        self.find_special = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        size = max([*vocabulary.values(), *self.special.values()]) + 1
        self.strings = [""] * size
        for string, number in (vocabulary | self.special).items():
            self.strings[number] = string
        symbols = byte_symbols()
        self.inner = [vocabulary[s] for s in symbols]
        self.last = [vocabulary[s + self.end] for s in symbols]
        self.shift = size.bit_length()
        self.ranks, self.merged = {}, []
        for rank, (left, right) in enumerate(model["merges"]):
            self.ranks[vocabulary[left] << self.shift | vocabulary[right]] = rank
            self.merged.append(vocabulary[left + right])
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def merge(self, piece: str) -> bytes:
        """Ids of one piece of text after all merges, as 32-bit integers."""
        data = piece.encode()
        inner, shift, rank_of = self.inner, self.shift, self.ranks.get
        ids = [inner[b] for b in data]
        ids[-1] = self.last[data[-1]]
        count = len(ids)
        # A queue entry is rank * count + position: the lowest rank first,
        # and from left to right within a rank.
        queue = [
            rank * count + i
            for i, (left, right) in enumerate(zip(ids, ids[1:]))
            if (rank := rank_of(left << shift | right)) is not None
        ]
        if queue:
            following, previous = list(range(1, count + 1)), list(range(-1, count - 1))
            heapq.heapify(queue)
        while queue:
            rank, i = divmod(heappop(queue), count)
            right = following[i]
            left = ids[i]
            if left < 0 or right >= count or rank_of(left << shift | ids[right]) != rank:
                continue  # stale: one of the two symbols has merged meanwhile
            ids[i] = new = self.merged[rank]
            ids[right] = -1
            following[i] = after = following[right]
            if after < count:
                previous[after] = i
                if (rank := rank_of(new << shift | ids[after])) is not None:
                    heappush(queue, rank * count + i)
            before = previous[i]
            if before >= 0 and (rank := rank_of(ids[before] << shift | new)) is not None:
                heappush(queue, rank * count + before)
        return array("i", [i for i in ids if i >= 0]).tobytes()

    def pieces_of(self, word: str) -> list[str]:
        """The lower-cased pieces of a stretch without white space."""
        if has_newer_characters(word):
            return [piece for piece, _ in self.split_newer.pre_tokenize_str(self.normal_newer.normalize_str(word))]
        normal = unicodedata.normalize("NFC", word) if not word.isascii() else word
        # One character at a time: str.lower() has a rule for a final sigma.
        normal = normal.lower() if "Σ" not in normal else "".join(map(str.lower, normal))
        return [normal] if normal.isalpha() and normal.isascii() else self.split.findall(normal)

    def word_ids(self, word: str) -> bytes:
        """Ids of a stretch without white space, as 32-bit integers."""
        parts = []
        for piece in self.pieces_of(word):
            found = self.pieces.get(piece)
            if found is None:
                found = self.pieces[piece] = self.merge(piece)
            parts.append(found)
        return b"".join(parts)

    def encode_plain(self, text: str) -> bytes:
        words = text.split() if not _SEPARATORS.search(text) else _WORDS.findall(text)
        known = self.words
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        if len(self.pieces) > REMEMBERED_PIECES:
            self.pieces.clear()
        for word in set(words).difference(known):
            known[word] = self.word_ids(word)
        return b"".join([known[word] for word in words])

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text; special tokens written in it keep their id."""
        if not self.find_special or not self.find_special.search(text):
            return np.frombuffer(self.encode_plain(text), np.int32)
        parts, start = [], 0
        for match in self.find_special.finditer(text):
            parts += self.encode_plain(text[start:match.start()]), np.int32(self.special[match.group()]).tobytes()
            start = match.end()
        return np.frombuffer(b"".join([*parts, self.encode_plain(text[start:])]), np.int32)

    def decode(self, ids: list[int]) -> str:
        """Vocabulary strings joined by a space, word ends kept, as the
        vocabulary's own definition (which names no decoder) has it."""
        strings = self.strings
        return " ".join([strings[i] for i in ids])


_loaded: dict[int, WordBpe] = {}


def _coder(definition) -> WordBpe:
    """The worker's coder, built once for each broadcast vocabulary."""
    if definition.value["key"] not in _loaded:
        _loaded.clear()
        _loaded[definition.value["key"]] = WordBpe(definition.value["model"])
    return _loaded[definition.value["key"]]


def load_vocabulary(spark: SparkSession, path: str):
    with open(path, encoding="utf-8") as file:
        text = file.read()
    return spark.sparkContext.broadcast({"key": hashlib.sha256(text.encode()).hexdigest(), "model": json.loads(text)})


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def encode_texts(documents: DataFrame, vocabulary: str | None = None, id_column: str = "doc_id", decode: bool = False) -> DataFrame:
    """``id, token_ids array<int>`` for every row of ``documents``, and with
    ``decode`` also ``decoded``, the text that the ids stand for.

    A null or empty text has no ids.  Other columns are ignored, and repeated
    rows give repeated results.  ``vocabulary`` is the path of a tokenizer
    definition; by default the word vocabulary in ``TOKENIZER_DIR``.
    """
    definition = load_vocabulary(documents.sparkSession, vocabulary or default_vocabulary())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(definition)
        for part in text_slices(batches):
            ids = [coder.encode(text or "") for text in part.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            values = pa.array(np.concatenate(ids) if ids else np.empty(0, np.int32))
            columns = {id_column: part.column("id"), "token_ids": pa.ListArray.from_arrays(pa.array(ends), values)}
            if decode:
                columns["decoded"] = pa.array([coder.decode(row.tolist()) for row in ids], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    texts = documents.select(F.col(id_column).alias("id"), F.col("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(encoded, f"`{id_column}` {kind}, token_ids array<int>" + (", decoded string" if decode else ""))


def decode_ids(vocabulary_path: str, spark: SparkSession):
    """A column function from ``array<int>`` ids to their text; ids outside
    the vocabulary fail, null gives null."""
    definition = load_vocabulary(spark, vocabulary_path)

    @F.pandas_udf("string")
    def decoded(ids: pd.Series) -> pd.Series:
        coder = _coder(definition)
        return ids.map(lambda row: None if row is None else coder.decode(row.tolist()))

    return decoded


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every
    document, for comparing two runs or two tokenizers."""
    definition = load_vocabulary(spark, default_vocabulary())

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(definition)
        numbers = list(map(str, range(len(coder.strings))))
        for batch in batches:
            counts, of_ids, of_texts = [], [], []
            for row in batch.column("token_ids"):
                ids = row.values.to_numpy().tolist()
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(" ".join([numbers[i] for i in ids]).encode()).hexdigest())
                of_texts.append(hashlib.sha256(coder.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_texts, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return encode_texts(read_corpus_table(spark, tables_dir, "documents")).mapInArrow(
        digests, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
