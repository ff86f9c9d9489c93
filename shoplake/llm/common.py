"""What the corpus operators share: table readers, intermediate tables and
Arrow batches cut to a bounded size of text."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from shoplake.sources.tables import table_path
from shoplake.workspace import new_run_dir

# Text handled at once inside a task, in bytes.  A longer text is one slice.
SLICE_BYTES = 2_000_000

# Unicode white space, as the inside of a character class.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Letters of Latin-1 outside ASCII, and common marks that are neither letters,
# digits nor white space, as the insides of character classes.
LATIN_LETTERS = "À-ÖØ-öø-ÿ"
COMMON_MARKS = "¡-©«-±´¶-¸»¿×÷\u2010-\u2027\u2030-\u205e€"


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return the written table.

    Later steps read the files, so they survive lost executors, know the
    table's real size when they choose a join, and can split a hot key.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound_text_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """Send at most ``rows`` rows at once to Python in this session, unless it
    already sends fewer.  The default suits numbers; of whole texts, each of the
    several copies in a task would take tens of megabytes."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, rows)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each slice holds about ``SLICE_BYTES`` of
    ``column``, which bounds a task's memory whatever the length of texts."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        start = held = 0
        for row, size in enumerate(sizes):
            if row > start and held + size > SLICE_BYTES:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)


def has_newer_characters(text: str) -> bool:
    """Whether ``text`` holds a character that Python's Unicode tables lack.
    Other libraries may take it for a letter or a digit, or not."""
    return not text.isascii() and any(unicodedata.category(character) == "Cn" for character in set(text))


class Remembered(dict):
    """Values that ``find`` gives for keys, each found out when first asked for.

    Once there are more than ``limit``, ``trim`` sets all aside.  Those asked
    for again come back, and the rest goes at the next time."""

    def __init__(self, find: Callable, limit: int):
        super().__init__()
        self.find, self.limit, self.aside = find, limit, {}

    def __missing__(self, key):
        found = self.aside.get(key)
        if found is None:
            found = self.find(key)
        self[key] = found
        return found

    def trim(self) -> None:
        if len(self) > self.limit:
            self.aside = dict(self)
            self.clear()
