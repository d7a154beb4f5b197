import random
import re
from collections import Counter

import pytest

from salescope.llm import phrases


def brute_force(docs, least, covered=50):
    counts = {}
    for lang, text in docs:
        found = counts.setdefault(lang or "und", Counter())
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = [w for w in re.split("[ \t]+", piece) if w]
            for size in (1, 2, 3):
                found.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = {}
    for lang, found in counts.items():
        n = sum(c for p, c in found.items() if len(p) == 1)
        frequent = {p: c for p, c in found.items() if len(p) > 1 and c >= least}
        for phrase, a in frequent.items():
            cuts = [(10**6 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            longer = [c for p, c in frequent.items() if len(p) > len(phrase) and phrase in (p[:2], p[1:])]
            if all(100 * c < covered * a for c in longer):
                out[lang, " ".join(phrase)] = (a, found[phrase[:k]], found[phrase[k:]], n, score)
    return out


@pytest.fixture
def small_buckets(monkeypatch):
    monkeypatch.setattr(phrases, "BUCKET", 200)


@pytest.mark.parametrize("common", [2, 20, 10**9])
def test_collocations_match_brute_force(spark, small_buckets, monkeypatch, common):
    monkeypatch.setattr(phrases, "COMMON", common)
    rng = random.Random(common)
    words = ["a", "B", "cé", "dd", "e\x00e", "ß", "San", "Francisco", "of"]
    docs = []
    for _ in range(80):
        text = "".join(rng.choices(words, weights=[9, 5, 4, 3, 2, 2, 1, 1, 9])[0] + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n"]) for _ in range(rng.randrange(120)))
        docs.append((rng.choice(["en", "de", None]), text + rng.choice(["", "in San Francisco Bay"])))
    docs += [("en", None), ("en", ""), (None, " ,. "), ("xx", "one"), ("en", "long " * 2000), docs[0], docs[0]]
    table = spark.createDataFrame([(lang, text, 1) for lang, text in docs], "lang string, text string, n int").repartition(3)
    found = {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in phrases.collocations(table, window=300).collect()}
    assert found == brute_force(docs, 10)
    assert len(found) > 20


def test_empty_table_has_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).isEmpty()


def test_top_phrases_are_ranked(spark, tmp_path):
    rows = [(i, "x y. " * 4 + "p q r. " * 3, "en") for i in range(5)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    found = [(r["rank"], r.phrase, r.a, r.score) for r in phrases.top_phrases(spark, str(tmp_path)).orderBy("rank").collect()]
    assert found == [(1, "x y", 20, 10**6), (2, "p q r", 15, 10**6)]
