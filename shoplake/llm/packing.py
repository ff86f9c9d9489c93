"""Packs tokenized documents into as few training sequences as it can.

Best-fit decreasing: the longest pieces first, each into the sequence with the
least room that still holds it.  Sequences with equal room are as good as each
other, and so are pieces of equal length.  So the packing is worked out on the
numbers of pieces of each length, for many pieces in one step, and the plan
that results does not grow with the corpus: it says which pieces of a length, in
counted order, go to which range of sequences.  A segment tree over the room left
finds the tightest open sequences in logarithmic time.

Spark tasks encode the documents, count the lengths and look each piece up in
the plan.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplake.llm.bpe import byte_symbols, default_vocabulary
from shoplake.llm.common import COMMON_MARKS, LATIN_LETTERS, WHITE_SPACE, Remembered, read_corpus_table, stored, text_slices

SEQUENCE_TOKENS = 2048
END_ID = 0


class WordEncoder:
    """Encodes texts with the tokenizers library and a vocabulary that cuts at
    white space and drops it, asking the library once for each distinct piece."""

    # Texts for which lower case and the vocabulary's own pieces are plain.
    PLAIN = re.compile(f"[\t\n\r -~{LATIN_LETTERS}{COMMON_MARKS}]*")
    PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[a-z{LATIN_LETTERS}]+|[0-9]|[^\\s0-9a-z{LATIN_LETTERS}]+")
    WORDS = re.compile(f"[^{WHITE_SPACE}]+")

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.tokenize = self.tokenizer.model.tokenize
        self.symbols = dict(enumerate(byte_symbols()))
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.pieces = Remembered(self.piece_ids, 500_000)

    def piece_ids(self, piece: str) -> bytes:
        tokens = self.tokenize(piece.encode().decode("latin-1").translate(self.symbols))
        return array("I", [token.id for token in tokens]).tobytes()

    def library_ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The text's ids as 32-bit integers."""
        self.pieces.trim()
        if any(special in text for special in self.special):
            return self.library_ids(text)
        if self.PLAIN.fullmatch(text):
            return b"".join(map(self.pieces.__getitem__, self.PIECES.findall(text.lower())))
        return b"".join(
            self.encode(word) if self.PLAIN.fullmatch(word) else self.library_ids(word) for word in self.WORDS.findall(text)
        )


_encoders: dict[str, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    """The worker's encoder, built once for each vocabulary."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = WordEncoder(definition)
    return _encoders[definition]


def token_pieces(
    documents: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID, with_ids: bool = True, id_column: str = "doc_id"
) -> DataFrame:
    """``id, piece, start, length, ids_crc32, token_ids`` for every document:
    its ids and ``end_id`` behind them, cut after every ``size`` ids.

    ``task`` and ``nth`` count the pieces of equal length in each task.
    ``token_ids`` is left out unless ``with_ids``.  A null or empty text is the
    end id alone.  ``vocabulary`` is the path of a tokenizer definition.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    end = array("I", [end_id]).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = _encoder(definition.value), TaskContext.get().partitionId()
        seen = [0] * (size + 1)
        for part in text_slices(batches):
            rows, ids = [], []
            for row, text in enumerate(part.column("text").to_pylist()):
                whole = encoder.encode(text or "") + end
                for piece, start in enumerate(range(0, len(whole), 4 * size)):
                    data = whole[start:start + 4 * size]
                    length = len(data) // 4
                    rows.append((row, piece, start // 4, length, zlib.crc32(data), task, seen[length]))
                    seen[length] += 1
                    if with_ids:
                        ids.append(data)
            row, *columns = np.array(rows, np.int64).T
            arrays = [part.column("id").take(pa.array(row)), *map(pa.array, columns)]
            if with_ids:
                ends = np.cumsum([0, *columns[2]], dtype=np.int32)
                arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32))))
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    names = [id_column, "piece", "start", "length", "ids_crc32", "task", "nth", *(["token_ids"] if with_ids else [])]
    texts = documents.select(F.col(id_column).alias("id"), F.col("text"))
    kinds = [texts.schema["id"].dataType.simpleString(), *["long"] * 6, "array<int>"]
    return texts.mapInArrow(cut, ", ".join(f"`{name}` {kind}" for name, kind in zip(names, kinds)))


class RoomTree:
    """A segment tree that marks how much room the open sequences have."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.marked = [False] * (2 * self.leaves)

    def mark(self, room: int, there: bool) -> None:
        node = self.leaves + room
        self.marked[node] = there
        while node > 1:
            node //= 2
            self.marked[node] = self.marked[2 * node] or self.marked[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The least room marked that holds ``length``."""
        node = self.leaves + length
        while not self.marked[node]:
            # To the next subtree on the right.
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.marked[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_decreasing(numbers: Mapping[int, int], size: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Where pieces go, given how many there are of each length up to ``size``.

    Each row is ``length, first, sequence, offset, count``: of the pieces with
    this length, the ``count`` from the one numbered ``first`` on go to as many
    sequences from ``sequence`` on, each at ``offset``.  Rows are in order of
    length and ``first``.
    """
    tree = RoomTree(size)
    open_ranges: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]
    plan, sequences = [], 0

    def put_back(room: int, start: int, count: int) -> None:
        if count:
            open_ranges[room].append((start, count))
            tree.mark(room, True)

    for length in sorted(numbers, reverse=True):
        first, left = 0, numbers[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                fresh = -(-left // (size // length))
                put_back(size, sequences, fresh)
                sequences += fresh
                continue
            start, count = open_ranges[room].pop()
            tree.mark(room, bool(open_ranges[room]))
            # A sequence that took a piece is tighter than before, so it takes
            # more of the same length as long as they fit.
            each = min(room // length, left)
            filled = min(count, left // each)
            for nth in range(each):
                plan.append((length, first, start, size - room + nth * length, filled))
                first += filled
            left -= each * filled
            put_back(room - each * length, start, filled)
            put_back(room, start + filled, count - filled)
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in place of ``task`` and
    ``nth``.  ``pieces`` must be a stored table, as it is read twice."""
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = stored(counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "packing-counts")
    numbers = {row["length"]: row["n"] for row in before.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = pieces.sparkSession.sparkContext.broadcast(best_fit_decreasing(numbers, size))

    @F.pandas_udf("sequence_id long, offset long")
    def placed(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        length, first, sequence, offset, _ = plan.value.T
        row = np.searchsorted(length << 48 | first, lengths.to_numpy() << 48 | numbers.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": sequence[row] + numbers.to_numpy() - first[row], "offset": offset[row]})

    columns = [name for name in pieces.columns if name not in ("task", "nth")]
    return (
        pieces.join(before.drop("n"), ["length", "task"])
        .withColumn("placed", placed("length", F.col("before") + F.col("nth")))
        .select(*columns, "placed.*")
    )


def pack_documents(
    documents: DataFrame, vocabulary: str | None = None, size: int = SEQUENCE_TOKENS, end_id: int = END_ID, with_ids: bool = True, id_column: str = "doc_id"
) -> DataFrame:
    """``id, piece, start, length, ids_crc32, token_ids, sequence_id, offset``:
    the pieces of all documents and their places in sequences of ``size`` ids.

    A document has more than one piece only if it is longer than a sequence.
    Sequences are numbered from 0 and filled from offset 0 without gaps.  Null
    and empty texts hold the end id alone; repeated rows and rows without an id
    are packed like any other; an empty table gives no sequences.
    """
    pieces = token_pieces(documents, vocabulary or default_vocabulary(), size, end_id, with_ids, id_column)
    return pack_pieces(stored(pieces, "token-pieces"), size)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a
    checksum of its ids."""
    return pack_documents(read_corpus_table(spark, tables_dir, "documents"), with_ids=False).withColumn("piece", F.col("piece").cast("int"))
