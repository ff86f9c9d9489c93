"""Removes a site's boilerplate lines: those on a large share of its pages.

For each host, the number of pages that contain a line is divided by the
host's number of pages.  A line is boilerplate when this share is surely beyond
a given ratio: the fewer pages a host has, the larger the share must be.
Pages with the same text count once, as copies of one document say nothing
about what a site repeats.

Near copies of a document look like boilerplate to each other.  What tells them
from pages with a common menu is that little else is left of them.  So a page
loses such lines only if most of its text is its own.

At most ``lines per page / ratio`` lines of a host can pass the ratio, so the
list that each page is cleaned with stays short however large the host is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.common import read_corpus_table, stored

BOILERPLATE_RATIO = 0.05
# How sure the share must be, in standard deviations: 95 %.
DEVIATIONS = 1.64
# The part of a page's text that must be its own.
OWN_PART = 0.5


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _line_key(line: Column) -> Column:
    """A 64-bit key of the line without outer white space; null if blank."""
    trimmed = F.btrim(line, F.lit(" \t\r\f\v"))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _least_share(found: Column, pages: Column) -> Column:
    """Lower end of the confidence interval (Wilson's) of a share."""
    share, square = found / pages, DEVIATIONS**2
    spread = DEVIATIONS * F.sqrt(share * (1 - share) / pages + square / (4 * pages * pages))
    return (share + square / (2 * pages) - spread) / (1 + square / pages)


def boilerplate_lines(documents: DataFrame, host_column: str, text_column: str = "text", ratio: float = BOILERPLATE_RATIO) -> DataFrame:
    """``host, keys``: the keys of each host's boilerplate lines, for hosts that
    have any.  Pages without a host are judged together as one site.  Equal
    texts are told by 64-bit hashes."""
    pages = documents.select(F.col(host_column).alias("host"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("page"))
    totals = pages.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    repeated = (
        pages.select("host", "page", F.array_distinct(F.transform(_lines(F.col("text")), _line_key)).alias("keys"))
        .distinct()
        .select("host", F.explode("keys").alias("key"))
        .filter(F.col("key").isNotNull())
        .groupBy("host", "key")
        .agg(F.count("*").alias("found"))
        .filter(F.col("found") > 1)
    )
    return (
        repeated.alias("r")
        .join(totals.alias("t"), F.expr("r.host <=> t.host"))
        .filter(_least_share(F.col("found"), F.col("pages")) > ratio)
        .groupBy("r.host")
        .agg(F.collect_list("key").alias("keys"))
    )


def drop_boilerplate(
    documents: DataFrame, host_column: str = "source", text_column: str = "text", size_column: str = "n_chars", ratio: float = BOILERPLATE_RATIO
) -> DataFrame:
    """``documents`` with its own columns and rows, without boilerplate lines.

    Lines are compared without outer white space, and blank lines stay.  A page
    that is mostly boilerplate stays as it is, and so does a null text.  The
    length in ``size_column``, if there is one, follows the text.
    """
    found = stored(boilerplate_lines(documents, host_column, text_column, ratio), "boilerplate-lines")
    text, lines = F.col(f"page.{text_column}"), _lines(F.col(f"page.{text_column}"))
    own = F.array_join(F.filter(lines, lambda line: ~F.coalesce(F.array_contains(F.col("boilerplate.keys"), _line_key(line)), F.lit(False))), "\n")
    cleaned = (
        documents.alias("page")
        .join(found.alias("boilerplate"), F.col(f"page.{host_column}").eqNullSafe(F.col("boilerplate.host")), "left")
        .select(*[
            F.when(F.col("boilerplate.keys").isNotNull(), own).otherwise(text).alias(name) if name == text_column else F.col(f"page.`{name}`")
            for name in documents.columns
        ], text.alias("_before"))
    )
    mostly_own = F.length(text_column) >= OWN_PART * F.length("_before")
    cleaned = cleaned.withColumn(text_column, F.when(mostly_own, F.col(text_column)).otherwise(F.col("_before"))).drop("_before")
    if size_column not in documents.columns:
        return cleaned
    size = F.length(text_column).cast(documents.schema[size_column].dataType)
    return cleaned.withColumn(size_column, F.coalesce(size, F.col(size_column)))


def cleaned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its source's boilerplate lines."""
    return drop_boilerplate(read_corpus_table(spark, tables_dir, "documents"))


CLEANED_DOCUMENTS_SQL = r"""
WITH lines AS (
    SELECT doc_id, source, text AS page, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS position
    FROM documents
), keyed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS body FROM lines
), shares AS (
    SELECT source, body, count(DISTINCT page) AS found, pages, found / pages AS share
    FROM keyed JOIN (
        SELECT source, count(*) AS pages FROM (SELECT DISTINCT source, text FROM documents) GROUP BY source
    ) USING (source)
    WHERE body <> '' GROUP BY source, body, pages
), boilerplate AS (
    SELECT source, body FROM shares
    WHERE found > 1
      AND (share + 1.64 * 1.64 / (2 * pages) - 1.64 * sqrt(share * (1 - share) / pages + 1.64 * 1.64 / (4 * pages * pages)))
          / (1 + 1.64 * 1.64 / pages) > 0.05
), kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY position) AS own
    FROM keyed ANTI JOIN boilerplate USING (source, body) GROUP BY doc_id
), cleaned AS (
    SELECT * REPLACE (CASE WHEN 2 * length(coalesce(own, '')) >= length(text) THEN coalesce(own, '') ELSE text END AS text)
    FROM documents LEFT JOIN kept USING (doc_id)
)
SELECT doc_id, text, lang, source, coalesce(length(text), n_chars) AS n_chars FROM cleaned
"""
