"""Allow and block entries for page addresses, looked up in a trie.

The trie holds reversed host labels (``org``, ``example``) and, below a host,
path segments.  It is built from the caller's entries, which the Spark driver
already holds, and sent once to each executor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.common import read_corpus_table

MAX_ENTRIES = 1_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Entry(NamedTuple):
    verdict: str
    host: str
    path: str


class Node:
    """One host label or path segment: what follows it, and the entries whose
    last, possibly unfinished, path segment starts here."""

    __slots__ = ("below", "paths", "ends")

    def __init__(self):
        self.below: dict[str, Node] = {}
        self.paths: Node | None = None
        self.ends: dict[str, Entry] = {}


def build_trie(entries: Iterable[Entry]) -> Node:
    root = Node()
    for entry in entries:
        node = root
        for label in reversed(entry.host.split(".")):
            node = node.below.setdefault(label, Node())
        node.paths = node.paths or Node()
        node = node.paths
        *whole, last = entry.path.split("/")
        for segment in whole:
            node = node.below.setdefault(segment, Node())
        if last not in node.ends or entry.verdict == "block":
            node.ends[last] = entry
    return root


def _path_matches(node: Node, path: str) -> Iterator[Entry]:
    for segment in path.split("/"):
        for start, entry in node.ends.items() if len(node.ends) <= len(segment) else (
            (segment[:n], node.ends.get(segment[:n])) for n in range(len(segment) + 1)
        ):
            if entry and segment.startswith(start):
                yield entry
        node = node.below.get(segment)
        if node is None:
            return


def longest_match(trie: Node, host: str, path: str) -> Entry | None:
    """The entry with most characters that covers ``host`` and starts
    ``path``; of equally long ones, the one with the longer host."""
    best, size = None, (0, 0)
    node = trie
    for label in reversed(host.split(".")):
        node = node.below.get(label)
        if node is None:
            break
        if node.paths:
            for entry in _path_matches(node.paths, path):
                found = (len(entry.host) + len(entry.path), len(entry.host))
                if found > size:
                    best, size = entry, found
    return best


def judge_urls(
    pages: DataFrame, entries: Sequence[Entry], default: str = "allow", id_column: str = "page_id", url_column: str = "url"
) -> DataFrame:
    """``id, host, path, rule, verdict`` for every row of ``pages``.

    An entry fits its host and all its subdomains when the address's path
    starts with the entry's path.  The longest fitting entry decides; without
    one, ``rule`` is null and ``verdict`` is ``default``.  An address that is
    null or has no ``://`` has an empty host and path.  Other columns are
    ignored; repeated rows give repeated results.
    """
    if len(entries) > MAX_ENTRIES:
        raise ValueError(f"{len(entries)} entries; the broadcast trie holds at most {MAX_ENTRIES}")
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(entries))

    @F.pandas_udf("rule string, verdict string")
    def judged(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [longest_match(trie.value, host, path) for host, path in zip(hosts, paths)]
        return pd.DataFrame({
            "rule": [entry and entry.host + entry.path for entry in found],
            "verdict": [entry.verdict if entry else default for entry in found],
        })

    url = F.coalesce(F.col(url_column), F.lit(""))
    parts = pages.select(
        F.col(id_column),
        F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), _UPPER, _LOWER).alias("host"),
        F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1).alias("path"),
    )
    return parts.withColumn("judged", judged("host", "path")).select(id_column, "host", "path", "judged.*")


SITE_ENTRIES = (
    Entry("allow", "org", "/"),
    Entry("block", "example.org", "/es/"),
    Entry("block", "example.org", "/en/1"),
    Entry("allow", "com", "/fr/"),
    Entry("block", "com", "/de/"),
)


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the site entries on every page."""
    return judge_urls(read_corpus_table(spark, tables_dir, "pages"), SITE_ENTRIES)
