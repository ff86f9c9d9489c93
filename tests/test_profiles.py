"""Name checks against plain Python, and buyer segments against their centres."""

from __future__ import annotations

import unicodedata

import numpy as np

from shoplake.plans import customers, profiling
from shoplake.sources.tables import read_customers

WS = " \t\n\r"


def brute_force_name_issues(names):
    counts = {}

    def add(k):
        counts[k] = counts.get(k, 0) + 1

    for n in names:
        if n is None:
            add("null")
            continue
        blank = len(n) > 0 and all(ch in WS for ch in n)
        if n == "":
            add("empty")
        if blank:
            add("blank")
        if not blank and n and (n[0] in WS or n[-1] in WS):
            add("padded")
        if "  " in n:
            add("double_space")
        if unicodedata.normalize("NFC", n) != n:
            add("not_nfc")
        if len(n) > 100:
            add("long")
    return counts


def test_customer_name_issues_match_python(spark, odd, sf001):
    for folder in (odd, sf001):
        names = [r["full_name"] for r in read_customers(spark, folder).select("full_name").collect()]
        got = {r["category"]: r["customers"] for r in profiling.customer_name_issues(spark, folder).collect()}
        assert got == brute_force_name_issues(names)


def test_segments_assign_each_buyer_once(spark, sf001):
    seg = customers.customer_segments(spark, sf001, k=4)
    rows = seg.collect()
    buyers = customers.rfm_table(spark, sf001, customers.presets.AS_OF).count()
    assert len(rows) == buyers == len({r["customer_id"] for r in rows})
    assert {r["segment"] for r in rows} <= {0, 1, 2, 3}
    # Segments separate buyers: the mean log-spend differs between segments.
    spend = {}
    for r in rows:
        spend.setdefault(r["segment"], []).append(np.log1p(max(float(r["monetary"]), 0.0)))
    means = sorted(np.mean(v) for v in spend.values())
    assert len(means) >= 2 and means[-1] - means[0] > 0.1


def test_segments_are_a_k_means_fixed_point(spark, sf01):
    rows = customers.customer_segments(spark, sf01, k=4).collect()
    feats = np.array(
        [
            [np.log1p(max(r["recency_days"], 0)), np.log1p(r["frequency"]), np.log1p(max(float(r["monetary"]), 0.0))]
            for r in rows
        ]
    )
    x = (feats - feats.mean(axis=0)) / feats.std(axis=0, ddof=1)
    labels = np.array([r["segment"] for r in rows])
    centres = {s: x[labels == s].mean(axis=0) for s in set(labels)}
    keys = sorted(centres)
    dist = np.stack([((x - centres[s]) ** 2).sum(axis=1) for s in keys], axis=1)
    nearest = np.array(keys)[dist.argmin(axis=1)]
    # Settled centres: (almost) every buyer sits in the segment of its nearest centre.
    assert (nearest == labels).mean() > 0.99
