"""Turns crawled documents into token ids for training, stage by stage.

Each stage is a function of ``(spark, docs, tables_dir)``.  Its result is
written as Parquet and is the next one's input.  All but the last return the
columns of ``documents``.  Rows need a ``doc_id`` to be found as a copy or as
contaminated; rows without one pass those stages.  An empty table passes all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.llm.bpe import encode_texts
from shoplake.llm.common import bound_text_batches, read_corpus_table, stored
from shoplake.llm.decontamination import find_contamination
from shoplake.llm.line_dedup import drop_boilerplate
from shoplake.llm.near_dedup import near_duplicates
from shoplake.llm.quality import document_statistics, fit_quality, keep_good, training_rows


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labelled ones,
    does not reject."""
    bound_text_batches(spark)
    labels = read_corpus_table(spark, tables_dir, "labels")
    return keep_good(docs, fit_quality(training_rows(document_statistics(docs), labels)))


def drop_site_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats on many pages."""
    return drop_boilerplate(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies."""
    copies = near_duplicates(docs).filter("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any passage of ten words from the benchmark."""
    found = find_contamination(docs, read_corpus_table(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id, token_ids, decoded``: the ids to train on, and the text that
    they stand for."""
    return encode_texts(docs, decode=True)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_site_boilerplate),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus-" + name.replace(" ", "-"))
    return docs
