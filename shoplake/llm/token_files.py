"""Token ids in compact binary files, coded with Simple-8b.

A 64-bit word holds a 4-bit selector and as many ids as fit, all of one bit
width; ids too wide for any selector are written in full behind the words
they are missing from.  A file is a sequence of blocks, each decodable alone:

    ids, words, escapes              three 32-bit counts
    words                            64 bits each
    escape positions, escape ids     32 and 64 bits each

then an index: document ids and their token counts (64 bits each), each
block's offset (64 bits), the number of documents and of blocks, and ``S8BTOKEN``.
Everything is little-endian.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplake.llm.bpe import byte_symbols
from shoplake.llm.common import COMMON_MARKS, LATIN_LETTERS, WHITE_SPACE, Remembered, has_newer_characters, read_corpus_table, text_slices
from shoplake.workspace import new_run_dir

VOCABULARY_FILE = "byte_bpe_50k.json"
END_ID = 2
BLOCK_IDS = 1 << 17
MAGIC = b"S8BTOKEN"

# Ids in a word and bits of each, by selector.
PACKINGS = ((240, 0), (120, 0), (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6),
            (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60))


def _shifted(values: np.ndarray, places: int) -> np.ndarray:
    """``values`` from ``places`` on, closed with zeros."""
    result = np.zeros_like(values)
    result[:max(0, len(values) - places)] = values[places:]
    return result


def _selectors(bits: np.ndarray) -> np.ndarray:
    """For each position, the selector that packs most ids from there on,
    given the bits that each id needs; ids behind the end need none."""
    widest = {1: bits}
    while 2 * max(widest) <= PACKINGS[0][0]:
        reach = max(widest)
        widest[2 * reach] = np.maximum(widest[reach], _shifted(widest[reach], reach))
    chosen = np.full(len(bits), 15, np.uint8)
    for selector in range(14, -1, -1):
        count, width = PACKINGS[selector]
        reach = 1 << count.bit_length() - 1
        most = np.maximum(widest[reach], _shifted(widest[reach], count - reach)) if count > reach else widest[reach]
        np.putmask(chosen, most <= width, selector)
    return chosen


def pack(ids: np.ndarray) -> bytes:
    """One block of unsigned 64-bit ids."""
    ids = ids.astype(np.uint64)
    wide = np.flatnonzero(ids >> np.uint64(60))
    escapes, ids = ids[wide], ids.copy()
    ids[wide] = 0
    # The exponent of a float is its number of bits.  Close to 2 ** 60 it may
    # round up, where only the last selector is left anyway.
    selectors = _selectors(np.frexp(ids.astype(np.float64))[1].astype(np.uint8))
    counts = np.array([count for count, _ in PACKINGS])
    following = (np.arange(len(ids)) + counts[selectors]).tolist()
    starts, position, size = [], 0, len(ids)
    add = starts.append
    while position < size:
        add(position)
        position = following[position]
    starts = np.array(starts, np.int64)
    chosen = selectors[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    padded = np.concatenate([ids, np.zeros(60, np.uint64)])
    for selector, (count, width) in enumerate(PACKINGS):
        rows = np.flatnonzero(chosen == selector)
        if width and len(rows):
            word, places = words[rows], starts[rows]
            for place in range(count):
                word |= padded[places + place] << np.uint64(place * width)
            words[rows] = word
    return b"".join([
        struct.pack("<3I", len(ids), len(words), len(wide)),
        words.astype("<u8").tobytes(), wide.astype("<u4").tobytes(), escapes.astype("<u8").tobytes(),
    ])


def unpack(block: bytes) -> np.ndarray:
    """The ids of one block."""
    size, n_words, n_escapes = struct.unpack_from("<3I", block)
    words = np.frombuffer(block, "<u8", n_words, 12)
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array([count for count, _ in PACKINGS])[selectors]
    starts = np.cumsum(counts) - counts
    ids = np.zeros(size + 240, np.uint64)
    for selector, (count, width) in enumerate(PACKINGS):
        rows = np.flatnonzero(selectors == selector)
        if width and len(rows):
            shifts = np.arange(count, dtype=np.uint64) * np.uint64(width)
            ids[starts[rows, None] + np.arange(count)] = (words[rows, None] >> shifts) & np.uint64((1 << width) - 1)
    if n_escapes:
        behind = 12 + 8 * n_words
        ids[np.frombuffer(block, "<u4", n_escapes, behind)] = np.frombuffer(block, "<u8", n_escapes, behind + 4 * n_escapes)
    return ids[:size]


def _file_system(uri: str):
    """The file system and plain path of a shared folder's address."""
    if uri.startswith("file:/") and not uri.startswith("file:///"):
        uri = "file://" + uri[len("file:"):]
    return pa.fs.FileSystem.from_uri(uri)


def write_file(uri: str, documents: Iterable[tuple[int, np.ndarray]]) -> tuple[int, int]:
    """Write documents' ids to one file; returns the numbers of documents and
    ids.  The file gets its name only when whole, so a task that is run again
    replaces it with the same content."""
    system, path = _file_system(uri)
    attempt = f"{path}.{TaskContext.get().taskAttemptId() if TaskContext.get() else 0}.part"
    system.create_dir(path.rpartition("/")[0], recursive=True)
    names, sizes, offsets = [], [], []
    held, waiting, at = [], 0, 0
    with system.open_output_stream(attempt) as out:

        def flush(least: int) -> None:
            nonlocal held, waiting, at
            ids = np.concatenate(held) if held else np.empty(0, np.uint32)
            done = 0
            while len(ids) - done >= least and done < len(ids):
                block = pack(ids[done:done + BLOCK_IDS])
                offsets.append(at)
                at += out.write(block)
                done += BLOCK_IDS
            held, waiting = [ids[done:]], max(0, len(ids) - done)

        for name, ids in documents:
            names.append(name)
            sizes.append(len(ids))
            held.append(ids)
            waiting += len(ids)
            if waiting >= BLOCK_IDS:
                flush(BLOCK_IDS)
        flush(1)
        out.write(b"".join(np.array(column, "<i8").tobytes() for column in (names, sizes, [*offsets, at])))
        out.write(struct.pack("<2q", len(names), len(offsets)) + MAGIC)
    system.move(attempt, path)
    return len(names), sum(sizes)


def read_file(uri: str) -> Iterator[tuple[int, np.ndarray]]:
    """Each document's id and token ids, in file order, one block at a time."""
    system, path = _file_system(uri)
    with system.open_input_file(path) as file:
        end = file.size() - 24
        file.seek(end)
        n_documents, n_blocks, magic = struct.unpack("<2q8s", file.read(24))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a whole token file")
        start = end - 8 * (2 * n_documents + n_blocks + 1)
        file.seek(start)
        index = np.frombuffer(file.read(end - start), "<i8")
        names, sizes, offsets = np.split(index, [n_documents, 2 * n_documents])
        block, held = 0, np.empty(0, np.uint32)
        for name, size in zip(names.tolist(), sizes.tolist()):
            parts = [held]
            found = len(held)
            while found < size:
                file.seek(int(offsets[block]))
                parts.append(unpack(file.read(int(offsets[block + 1] - offsets[block]))))
                found += len(parts[-1])
                block += 1
            ids = np.concatenate(parts) if len(parts) > 1 else held
            yield name, ids[:size]
            held = ids[size:]


class PieceEncoder:
    """Encodes texts with the tokenizers library, asking it once for each
    distinct piece that the vocabulary's own split pattern cuts."""

    SPLIT = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE_SPACE}\p{{L}}\p{{N}}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")
    # The same pieces for texts of ASCII, common letters and marks alone.
    PLAIN = re.compile(f"[\t\n\r -~{LATIN_LETTERS}{COMMON_MARKS}]*")
    PLAIN_SPLIT = re.compile(
        rf"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z{LATIN_LETTERS}]+| ?[0-9]+| ?[^\s0-9A-Za-z{LATIN_LETTERS}]+|\s+(?!\S)|\s+"
    )
    REMEMBERED = 500_000

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.tokenize = self.tokenizer.model.tokenize
        self.symbols = dict(enumerate(byte_symbols()))
        self.special = {token.content: number for number, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.find_special = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.pieces = Remembered(self.piece_ids, self.REMEMBERED)

    def piece_ids(self, piece: str) -> bytes:
        tokens = self.tokenize(piece.encode().decode("latin-1").translate(self.symbols))
        return array("I", [token.id for token in tokens]).tobytes()

    def plain_ids(self, text: str) -> bytes:
        self.pieces.trim()
        if self.PLAIN.fullmatch(text):
            return b"".join(map(self.pieces.__getitem__, self.PLAIN_SPLIT.findall(text)))
        if has_newer_characters(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.pieces.__getitem__, self.SPLIT.findall(text)))

    def encode(self, text: str) -> np.ndarray:
        parts, start = [], 0
        for match in self.find_special.finditer(text):
            parts += self.plain_ids(text[start:match.start()]), np.uint32(self.special[match.group()]).tobytes()
            start = match.end()
        return np.frombuffer(b"".join([*parts, self.plain_ids(text[start:] if start else text)]), np.uint32)


_encoders: dict[str, PieceEncoder] = {}


def _encoder(definition: str) -> PieceEncoder:
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = PieceEncoder(definition)
    return _encoders[definition]


def write_token_files(documents: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID) -> list[tuple[str, int]]:
    """Encode ``documents (doc_id, text)`` into files below ``folder``, in
    ascending order of ``doc_id``, each document closed by ``end_id``.

    Returns each file's address and the number of ids in the files before it,
    one entry per task.  A null or empty text has the end id alone.  Rows that
    repeat a ``doc_id`` follow each other; rows without one are left out.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], np.uint32)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        uri = f"{folder}/part-{TaskContext.get().partitionId():06d}.s8b"
        count, ids = write_file(uri, (
            (name, np.concatenate([encoder.encode(text or ""), end]))
            for part in text_slices(batches)
            for name, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist())
        ))
        yield pa.RecordBatch.from_pylist([{"uri": uri, "documents": count, "ids": ids}])

    files = sorted(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
        .filter(F.col("doc_id").isNotNull())
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(written, "uri string, documents long, ids long")
        .collect()
    )
    before, starts = 0, []
    for file in files:
        starts.append((file.uri, before))
        before += file.ids
    return starts


def read_token_files(spark: SparkSession, files: list[tuple[str, int]]) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document in the files:
    the ids before it, its own, and the checksum of those as 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column("id").to_pylist():
                uri, start = files[number]
                rows = []
                for name, ids in read_file(uri):
                    rows.append((name, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                columns = zip(*rows) if rows else [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64()) for column in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"]
                )

    return spark.range(0, len(files), 1, max(1, len(files))).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token files and returns what is read back."""
    files = write_token_files(
        read_corpus_table(spark, tables_dir, "documents"),
        new_run_dir(spark, "token-files"),
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE),
    )
    return read_token_files(spark, files)
