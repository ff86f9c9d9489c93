"""Finds documents that contain passages of a benchmark, as a set join with
prefix filtering.

Items are cut into windows of consecutive words, and windows into overlapping
shingles.  A document can only contain a window that all of whose shingles it
has, so it is enough to look for one: the one that is rarest in the corpus.
Where that occurs far enough from the text's ends for the window to fit, the
window's other shingles must follow in their places, which proves that the
whole word sequence is there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.common import read_corpus_table, stored

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# Benchmark shingles that may be sent to every executor, at 16 bytes each.
BROADCAST_SHINGLES = 1_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Digits, the letters a to z and everything outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _lowered(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(_lowered(text), F.lit(WORD), 0)


def _shingles(words: Column, width: int) -> Column:
    """A hash of the ``width`` words from each position.  The last positions
    have fewer words and match nothing of that width."""
    return F.transform(words, lambda word, i: F.xxhash64(F.lit(width), word, *[F.get(words, i + F.lit(k)) for k in range(1, width)]))


def benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """``item_id, window, size, words``: the distinct windows of each item; an
    item of fewer words is one window, one without words has none."""
    words = F.col("words")
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
    return (
        benchmark.select("item_id", words_of(F.col("text")).alias("words"))
        .filter((F.size("words") > 0) & F.col("item_id").isNotNull())
        .select("item_id", F.explode(F.transform(starts, lambda start: F.slice(words, start, width))).alias("words"))
        .select("item_id", F.xxhash64("words").alias("window"), F.size("words").alias("size"), "words")
        .distinct()
    )


def find_contamination(documents: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, start, size, item_id`` for every place where a window of an
    item of ``benchmark (item_id, text)`` occurs in a text of ``documents
    (doc_id, text)``; ``start`` counts words from 0.

    Words are compared in lower case, without punctuation.  Null and empty
    texts have no words.  Rows that repeat an id or an item change nothing.
    Other columns are ignored.  Shingles are compared by 64-bit hashes.
    """
    items = stored(benchmark_windows(benchmark, width), "benchmark-windows")
    windows = items.select("window", "size", "words").distinct()
    widths = [row.width for row in windows.select(F.least("size", F.lit(SHINGLE_WORDS)).alias("width")).distinct().collect()]
    parts = [
        windows.filter(F.least("size", F.lit(SHINGLE_WORDS)) == width)
        .select("window", "size", F.posexplode(_shingles(F.col("words"), width)).alias("offset", "shingle"))
        .filter(F.col("offset") <= F.col("size") - width)
        .withColumn("width", F.lit(width))
        for width in widths
    ]
    if not parts:
        return documents.select("doc_id", F.lit(0).alias("start"), F.lit(0).alias("size")).join(items.select("item_id"), F.lit(False))
    shingles = parts[0]
    for part in parts[1:]:
        shingles = shingles.unionByName(part)
    shingles = stored(shingles, "benchmark-shingles")
    vocabulary = stored(shingles.select("shingle").distinct(), "benchmark-vocabulary")
    if vocabulary.count() <= BROADCAST_SHINGLES:
        vocabulary = F.broadcast(vocabulary)

    # Rows may repeat an id: a window must be whole in one of its texts.
    words = documents.select("doc_id", F.xxhash64("text").alias("version"), words_of(F.col("text")).alias("words"))
    found = words.select(
        "doc_id", "version", F.size("words").alias("n_words"), F.posexplode(_shingles(F.col("words"), widths[0])).alias("position", "shingle")
    )
    for other in widths[1:]:
        found = found.unionByName(words.select(
            "doc_id", "version", F.size("words").alias("n_words"), F.posexplode(_shingles(F.col("words"), other)).alias("position", "shingle")
        ))
    found = stored(found.join(vocabulary, "shingle", "left_semi").distinct(), "benchmark-occurrences")

    # Order by rarity; a window with a shingle that never occurs is dropped.
    frequencies = found.groupBy("shingle").agg(F.count("*").alias("frequency"))
    rarest = stored(
        shingles.join(frequencies, "shingle", "left")
        .groupBy("window", "size")
        .agg(F.min(F.struct(F.coalesce("frequency", F.lit(0)).alias("frequency"), "shingle", "offset")).alias("rarest"))
        .filter("rarest.frequency > 0")
        .select("window", "size", "rarest.shingle", "rarest.offset"),
        "benchmark-prefixes",
    )
    candidates = (
        found.join(rarest, "shingle")
        .withColumn("start", F.col("position") - F.col("offset"))
        .filter((F.col("start") >= 0) & (F.col("start") + F.col("size") <= F.col("n_words")))
        .select("doc_id", "version", "start", "size", "window")
    )
    # Every third shingle and the last one hold all words of the window.
    needed = stored(
        shingles.filter((F.col("offset") % F.col("width") == 0) | (F.col("offset") == F.col("size") - F.col("width")))
        .groupBy("window").agg(F.collect_list(F.struct("offset", "shingle")).alias("needed")),
        "benchmark-proofs",
    )
    proven = (
        candidates.join(needed, "window")
        .select("doc_id", "version", "start", "size", "window", F.size("needed").alias("n"), F.explode("needed").alias("part"))
        .select("doc_id", "version", "start", "size", "window", "n", (F.col("start") + F.col("part.offset")).alias("position"), "part.shingle")
        .join(found.select("doc_id", "version", "position", "shingle"), ["doc_id", "version", "position", "shingle"])
        .groupBy("doc_id", "version", "start", "size", "window", "n").count()
        .filter("count = n")
        .select("doc_id", "start", "size", "window")
        .distinct()
    )
    return proven.join(items.select("window", "item_id"), "window").select("doc_id", "start", "size", "item_id")


def contamination_report(documents: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Per document with benchmark passages: ``doc_id, n_hit`` (the words that
    any of them covers) and ``items``, the sorted ids of the items as text."""
    places = find_contamination(documents, benchmark, width)
    covered = F.flatten(F.transform("windows", lambda w: F.sequence(w["start"], w["start"] + w["size"] - 1)))
    return (
        places.groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", "size")).alias("windows"), F.collect_set(F.col("item_id").cast("string")).alias("items"))
        .select("doc_id", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"), F.sort_array("items").alias("items"))
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    documents = read_corpus_table(spark, tables_dir, "documents")
    report = contamination_report(documents, read_corpus_table(spark, tables_dir, "benchmark"))
    return (
        documents.select("doc_id", F.regexp_count(_lowered(F.col("text")), F.lit(WORD)).cast("long").alias("n_words"))
        .join(report, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
            F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )
