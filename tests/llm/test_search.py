import math
import random
import re
from collections import Counter

import pytest

from salescope.llm import search

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, queries, k):
    bags = [(doc_id, Counter(words(text))) for doc_id, text in docs if words(text)]
    documents, length = len(bags), sum(bag.total() for _, bag in bags)
    held = Counter(term for _, bag in bags for term in bag)
    out = []
    for item_id, text in queries:
        scored = []
        for doc_id, bag in bags:
            m = 75 + 25 * bag.total() * documents // length
            score = 0
            for term in words(text):
                if tf := bag[term]:
                    score += math.floor(1000 * math.log((2 * documents + 2) / (2 * held[term] + 1))) * (10**9 * tf // (1000 * tf + 12 * m))
            if score > 0:
                scored.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return out


@pytest.mark.parametrize("segment,block,k,at_once", [(8, 2, 3, 100), (50, 4, 5, 7), (4096, 128, 20, 100)])
def test_search_matches_brute_force(spark, monkeypatch, segment, block, k, at_once):
    monkeypatch.setattr(search, "QUERIES", at_once)
    rng = random.Random(segment)
    terms = ["the", "Of", "é", "Übung", "x1", "42", *[f"w{i}" for i in range(40)]]
    weights = [1 / (i + 1) for i in range(len(terms))]

    def text(n):
        return "".join(w + rng.choice([" ", "-", "\n", "_", "  "]) for w in rng.choices(terms, weights, k=n))

    docs = [(i, text(rng.randrange(1, 60))) for i in range(300)]
    docs += [(300 + i, docs[7][1]) for i in range(30)] + [(400, None), (401, ""), (402, "?!"), (403, "the " * 70_000), (404, text(3000))]
    queries = [(i, text(rng.randrange(1, 15))) for i in range(25)] + [(90, None), (91, ""), (92, "unseen"), (93, "the the w3")]
    table = spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, score int").repartition(3)
    found = search.search(table, spark.createDataFrame(queries, "item_id long, text string"), k, segment, block)
    assert sorted(tuple(r) for r in found.collect()) == sorted(brute_force(docs, queries, k))


def test_empty_tables_find_nothing(spark):
    docs, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), "long, text string"
    assert search.search(docs, spark.createDataFrame([], f"item_id {none}")).isEmpty()
    assert search.search(docs.limit(0), spark.createDataFrame([(1, "a")], f"item_id {none}")).isEmpty()
