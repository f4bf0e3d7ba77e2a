"""Ranked search against scores worked out one by one.  All texts are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from adresreg.llm import ranked_search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def expected(docs, queries, best):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    total = sum(bool(c) for _, c in counts)
    length = sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    rows = []
    for item, words in queries.items():
        scores = []
        for doc_id, c in counts:
            m = 100 - 50 + 50 * c.total() * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m))
                        for w in words if c[w])
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item, k + 1, doc_id, -score) for k, (score, doc_id) in enumerate(sorted(scores)[:best])]
    return sorted(rows, key=repr)


def test_ranks_equal_scores_worked_out_one_by_one(spark):
    draw = random.Random(3)
    words = [f"W{int(draw.paretovariate(0.6)) % 500}" for _ in range(3000)] + ["Straße", "漢字", "x1"]
    docs = [(k, " ".join(draw.choices(words, k=draw.choice([1, 5, 40, 200])))) for k in range(1, 500)]
    docs += [(k, docs[7][1]) for k in range(600, 640)]  # ties
    docs += [(700, None), (701, ""), (702, "..!\n"), (703, "w1 " * 70_000), (704, "w1-W2_w3"), (704, "w1-W2_w3")]
    queries = [(k, " ".join(draw.choices(words, k=30))) for k in range(20)]
    queries += [(30, None), (31, ""), (32, "unheard of"), (33, "w1"), (33, "w2 w1"), (None, "w3"), (34, docs[7][1]), (34, docs[7][1])]
    merged = {}
    for item, text in queries:
        merged.setdefault(item, set()).update(terms(text))
    table = spark.createDataFrame(docs + [(None, "w1 w2")], "doc_id long, text string").withColumns(
        {n: F.lit(0) for n in ("term", "block", "query", "score")})
    asked = spark.createDataFrame(queries, "item_id long, text string").withColumns({n: F.lit(0) for n in ("term", "query", "group")})
    found = ranked_search.ranked_search(table.repartition(3), asked, 10)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == expected(docs, merged, 10)


def test_empty_tables(spark):
    docs, none = (spark.createDataFrame(rows, "doc_id long, item_id long, text string") for rows in ([(1, 1, "a b")], []))
    assert ranked_search.ranked_search(docs, none).count() == 0
    assert ranked_search.ranked_search(none, docs).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_largest_impact_of_any_stretch(seed):
    draw = np.random.default_rng(seed)
    lists = [(np.sort(draw.choice(1000, size, replace=False)), draw.integers(1, 99, size)) for size in (1, 7, 300, 1000)]
    impacts = ranked_search.ImpactLists(lists, 1000)
    first, end = np.sort(draw.integers(0, 1001, (2, 200)), axis=0)
    largest, _ = impacts.largest(*impacts.stretches(np.arange(4), first, end))
    for k, (docs, impact) in enumerate(lists):
        assert largest[:, k].tolist() == [impact[(docs >= a) & (docs < b)].max(initial=0) for a, b in zip(first, end)]
