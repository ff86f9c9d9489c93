"""Near-duplicate documents by circulant MinHash.

A text's set of word shingles is placed on a circle by one permutation.  A
second permutation, a fixed table around the same circle, is shifted by one
place for each coordinate of the signature, so a shingle's values for all
coordinates lie side by side in that table and a signature is the minimum of
a few table rows.

Signatures are cut into bands.  Documents that share a band are compared with
the band's first document, candidates that the signatures leave plausible are
confirmed on the full shingle sets, and links are followed to components.
Where a band then still holds documents of different components, they may be
thousands that resemble each other without reaching the threshold.  Signatures
can't tell these apart, but two sets that reach it must share one of their
rarest shingles, with enough others behind it in order of rarity.  So documents
of such bands are grouped by those, and in each group the ones outside its main
component are paired with the others that leave the threshold possible: a large
group of copies, or of texts on one pattern, never becomes all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.common import read_corpus_table, stored, text_slices
from shoplake.llm.components import connected_components
from shoplake.llm.word_hashes import hash_runs, hash_words, mix

CIRCLE = 1 << 20
MOST_COORDINATES = 192
# Chance that a pair exactly at the threshold shares no band.
MISSED = 1e-6
# Shingles are counted by the first bits of their hash, to tell the common ones.
COUNTED_BITS = 20


def band_shape(threshold: float) -> tuple[int, int]:
    """Bands and rows per band: the longest bands that find a pair at the
    threshold but for a chance of ``MISSED``, within ``MOST_COORDINATES``."""
    for rows in range(16, 0, -1):
        bands = math.ceil(math.log(MISSED) / math.log1p(-threshold**rows))
        if bands * rows <= MOST_COORDINATES:
            return bands, rows
    raise ValueError(f"a similarity of {threshold} is too low for {MOST_COORDINATES} coordinates")


@lru_cache(1)
def _shifted_table(coordinates: int) -> np.ndarray:
    """Row ``p`` holds the second permutation's values from place ``p`` on."""
    table = np.random.default_rng(20_200_903).permutation(CIRCLE).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.append(table, table[:coordinates - 1]), coordinates)


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """Circulant MinHash signature of a set of shingle hashes."""
    table = _shifted_table(coordinates)
    places = (mix(shingles) >> np.uint64(44)).astype(np.int64)
    lowest = np.full(coordinates, CIRCLE, np.uint32)
    for start in range(0, len(places), 2048):
        np.minimum(lowest, table[places[start:start + 2048]].min(axis=0), out=lowest)
    return lowest


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingles of ``width`` words, lower-cased
    from A to Z; a shorter text is one shingle, a text without words none."""
    words, bounds = hash_words(texts, lower=True)
    runs = hash_runs(words, width)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= width:
            yield np.unique(runs[start:end - width + 1])
        elif end > start:
            yield hash_runs(words[start:end], end - start)
        else:
            yield np.empty(0, np.uint64)


def _signed(texts: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """``id, n_shingles``, two sums that name the set, the low byte of each
    signature coordinate and the bands' hashes."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = mix(np.arange(1, bands + 1, dtype=np.uint64))
        for part in text_slices(batches):
            counts, names, sketches, keys = [], [], [], []
            for shingles in shingle_sets(part.column("text"), width):
                counts.append(len(shingles))
                names.append((int(shingles.sum(dtype=np.uint64).view(np.int64)), int(mix(shingles ^ salts[0]).sum(dtype=np.uint64).view(np.int64))))
                if not len(shingles):
                    sketches.append(b"")
                    keys.append([])
                    continue
                found = signature(shingles, bands * rows)
                sketches.append(found.astype(np.uint8).tobytes())
                total = salts.copy()
                for column in found.reshape(bands, rows).T:
                    total = mix(total * np.uint64(0x9E3779B97F4A7C15) + column)
                keys.append(total.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array(counts, pa.int64()),
                    pa.array([name for name, _ in names], pa.int64()),
                    pa.array([name for _, name in names], pa.int64()),
                    pa.array(sketches, pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                names=["id", "n_shingles", "name", "name2", "sketch", "bands"],
            )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(signed, f"id {kind}, n_shingles long, name long, name2 long, sketch binary, bands array<long>")


def _plausible(pairs: DataFrame, signatures: DataFrame, threshold: float, coordinates: int) -> DataFrame:
    """The pairs ``a, b`` whose set sizes and signatures allow the threshold.

    A signature may agree less than the sets do: pairs go only when theirs is
    seven standard deviations below the threshold."""
    least = coordinates * threshold - 7 * math.sqrt(coordinates * threshold * (1 - threshold))

    def agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 10_000):
                part = batch.slice(start, 10_000)
                a, b = (
                    np.frombuffer(b"".join(part.column(name).to_pylist()), np.uint8).reshape(-1, coordinates)
                    for name in ("sketch_a", "sketch_b")
                )
                yield part.filter(pa.array((a == b).sum(axis=1) >= least)).select(["a", "b"])

    side = lambda name: signatures.select(
        F.col("id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}")
    )
    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .filter(F.least("n_a", "n_b") >= (threshold - 1e-9) * F.greatest("n_a", "n_b"))
        .select("a", "b", "sketch_a", "sketch_b")
        .mapInArrow(agreeing, pairs.select("a", "b").schema)
    )


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, threshold: float) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets reach the threshold."""
    percent = round(threshold * 100, 6)

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for half in text_slices(iter([batch]), "text_a"):
                for part in text_slices(iter([half]), "text_b"):
                    # One document is often compared with many others.
                    distinct = part.column("text_b").dictionary_encode()
                    sets = list(shingle_sets(distinct.dictionary, width))
                    linked = []
                    for a, b in zip(shingle_sets(part.column("text_a"), width), distinct.indices.to_pylist()):
                        shared = len(np.intersect1d(a, sets[b], assume_unique=True))
                        linked.append(100 * shared >= percent * (len(a) + len(sets[b]) - shared))
                    yield part.filter(pa.array(linked, pa.bool_())).select(["a", "b"])

    side = lambda name: texts.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))
    return (
        pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
        .mapInArrow(similar, pairs.select("a", "b").schema)
    )


def _shingle_counts(texts: DataFrame, width: int) -> np.ndarray:
    """How many shingles of all ``texts`` start with each ``COUNTED_BITS`` bits.

    The table has a fixed size.  What a large share of the texts contains
    stands out in it at any size of the corpus."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTED_BITS, np.int64)
        for part in text_slices(batches):
            for shingles in shingle_sets(part.column("text"), width):
                np.add.at(counts, _counted_place(shingles), 1)
        places = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(counts[places])], names=["place", "n"])

    found = texts.mapInArrow(counted, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNTED_BITS, np.int64)
    counts[found.column("place").to_numpy()] = found.column("n").to_numpy()
    return counts


def _counted_place(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTED_BITS)).astype(np.int64)


def _rare_shingles(texts: DataFrame, width: int, threshold: float) -> DataFrame:
    """``id, shingle, size, left`` for the rarest shingles of each text, so many
    that two texts which reach the threshold have one of them in common.

    All texts order their shingles alike, by count and then by hash; ``left``
    is how many of the ``size`` shingles come from this one on.  A set of ``n``
    shares at least ``threshold * n`` with its partner, so the first of these
    in that order lies among the ``n - threshold * n + 1`` first of both."""
    counts = texts.sparkSession.sparkContext.broadcast(_shingle_counts(texts, width))

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows, found, sizes, left = [], [], [], []
            for row, shingles in enumerate(shingle_sets(part.column("text"), width)):
                size = len(shingles)
                often = counts.value[_counted_place(shingles)]
                first = np.lexsort((shingles, often))[:size - math.ceil((threshold - 1e-9) * size) + 1]
                # A count of one is a shingle that no other text has.
                places = np.flatnonzero(often[first] > 1)
                found.append(shingles[first[places]].view(np.int64))
                left.append(size - places)
                rows.append(np.full(len(places), row))
                sizes.append(np.full(len(places), size))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(np.concatenate(rows))), *(pa.array(np.concatenate(x)) for x in (found, sizes, left))],
                    names=["id", "shingle", "size", "left"],
                )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(rare, f"id {kind}, shingle long, size long, left long")


def _several_components(groups: DataFrame, key: str) -> DataFrame:
    """``key, main`` for the groups that hold several components, where
    ``main`` is the one with the most members there."""
    return (
        groups.groupBy(key, "component").count()
        .groupBy(key).agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("components"))
        .filter("components > 1").select(key, "main")
    )


def near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``id, n_shingles, component_id`` for every document.

    Two documents are linked when the Jaccard similarity of their sets of
    ``width``-word shingles is at least ``threshold``; ``component_id`` is the
    smallest id that links lead to.  Documents without words, null and empty
    texts included, are linked with nothing.  Ids should be unique and not
    null: rows that repeat an id are equal in the result.  Other columns are
    ignored.
    """
    bands, rows = band_shape(threshold)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    signatures = stored(_signed(texts, width, bands, rows), "near-signatures")

    # Documents with equal sets are one class, represented by its smallest id.
    classes = stored(
        signatures.filter("n_shingles > 0").groupBy("name", "name2", "n_shingles").agg(F.min("id").alias("class"), F.count("*").alias("n"))
        .filter("n > 1").drop("n"),
        "near-classes",
    )
    members = stored(
        signatures.select("id", "n_shingles", "name", "name2").join(classes, ["name", "name2", "n_shingles"], "left")
        .select("id", "n_shingles", F.coalesce("class", "id").alias("class")),
        "near-members",
    )
    copies = members.filter("id <> class").select("id").distinct()
    single = signatures.filter("n_shingles > 0").join(copies, "id", "left_anti")

    banded = single.select("id", F.explode("bands").alias("band"))
    firsts = stored(
        banded.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last").select("band", "first"),
        "near-bands",
    )
    shared = stored(banded.join(firsts, "band"), "near-shared-bands")
    # All later steps need the documents of shared bands alone.  Their ids are
    # written first, so that the joins know their size.
    banded_ids = stored(shared.select("id").distinct(), "near-ids")
    sides = signatures.join(banded_ids, "id", "left_semi").select("id", "n_shingles", "sketch").dropDuplicates(["id"])
    sides = stored(sides, "near-sketches")
    texts = stored(texts.join(banded_ids, "id", "left_semi").dropDuplicates(["id"]), "near-texts")

    pairs = shared.filter("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct()
    pairs = stored(_plausible(pairs, sides, threshold, bands * rows), "near-pairs")
    links = stored(_confirmed(pairs, texts, width, threshold), "near-links")
    found = connected_components(links)

    # Documents of bands that still hold several components.
    grouped = stored(
        shared.select("id", "band").join(found, "id", "left").select("band", "id", F.coalesce("component", "id").alias("component")),
        "near-groups",
    )
    open_ids = stored(
        grouped.join(_several_components(grouped, "band"), "band").select("id", "component").distinct(), "near-open-documents"
    )
    rest = stored(texts.join(open_ids, "id", "left_semi"), "near-texts")
    alike = stored(_rare_shingles(rest, width, threshold).join(open_ids, "id"), "near-rare-shingles")
    held = alike.join(stored(_several_components(alike, "shingle"), "near-mixed-shingles"), "shingle")
    outside = held.filter("component <> main").select(
        "shingle", F.col("id").alias("b"), F.col("component").alias("other"), F.col("size").alias("size_b"), F.col("left").alias("left_b")
    )
    # At the first shingle that two sets share, both must have enough left.
    needed = (threshold / (1 + threshold) - 1e-9) * (F.col("size") + F.col("size_b"))
    crossing = (
        held.join(outside, "shingle")
        .filter((F.col("component") != F.col("other")) & (F.least("left", "left_b") >= needed))
        .select(F.greatest("id", "b").alias("a"), F.least("id", "b").alias("b"))
        .distinct()
        .join(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), ["a", "b"], "left_anti")
    )
    crossing = stored(_plausible(crossing, sides, threshold, bands * rows), "near-pairs")
    more = stored(_confirmed(crossing, rest, width, threshold), "near-links")
    if not more.isEmpty():
        found = connected_components(links.unionByName(more))
    return (
        members.join(found.select(F.col("id").alias("class"), "component"), "class", "left")
        .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "class").alias("component_id"))
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles; the
    smallest id of each group stays."""
    documents = read_corpus_table(spark, tables_dir, "documents")
    return near_duplicates(documents, width=3, threshold=0.85).withColumn("kept", F.col("doc_id") == F.col("component_id"))
