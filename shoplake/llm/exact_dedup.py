"""Exact deduplication by progressive refinement.

Documents are grouped by the length of their text, then by a hash of its
start, and only those that still share a group have their whole content read
and hashed.  Texts count as equal when they differ in white space alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.common import read_corpus_table, stored

PREFIX_CHARS = 64


def single_spaced(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, keep_id, group_size`` for every document.

    ``keep_id`` is the smallest id among the documents with an equal text, and
    ``group_size`` their number.  Null and empty texts are equal to each other.
    Other columns are ignored.  Ids should be unique: rows that repeat one
    count in ``group_size`` and come back once each.
    """
    text = single_spaced(F.col(text_column))
    shapes = stored(
        documents.select(
            F.col(id_column).alias("id"),
            F.length(text).alias("length"),
            F.xxhash64(F.substring(text, 1, PREFIX_CHARS)).alias("start"),
        ),
        "exact-dedup-shapes",
    )
    # Each refinement keeps the groups of more than one document.
    lengths = stored(shapes.groupBy("length").count().filter("count > 1").select("length"), "exact-dedup-lengths")
    alike = stored(
        shapes.join(lengths, "length", "left_semi").groupBy("length", "start").count().filter("count > 1").drop("count"),
        "exact-dedup-groups",
    )
    candidates = shapes.join(alike, ["length", "start"], "left_semi").select("id").distinct()
    hashed = stored(
        documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .join(candidates, "id", "left_semi")
        .select("id", F.unhex(F.sha2(single_spaced(F.col("text")), 256)).alias("content")),
        "exact-dedup-content",
    )
    groups = stored(
        hashed.groupBy("content").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size")).filter("group_size > 1"),
        "exact-dedup-copies",
    )
    copies = hashed.join(groups, "content").select("id", "keep_id", "group_size").distinct()
    return (
        shapes.select("id")
        .join(copies, "id", "left")
        .select(
            F.col("id").alias(id_column),
            F.coalesce("keep_id", "id").alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for each document, with a digest of its text."""
    documents = read_corpus_table(spark, tables_dir, "documents")
    digests = documents.select("doc_id", F.sha2(single_spaced(F.col("text")), 256).alias("text_sha256"))
    return (
        exact_duplicates(documents)
        .join(digests, "doc_id")
        .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
    )


DOCUMENT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       sha256(body) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY body)
"""
