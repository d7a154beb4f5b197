"""Corpus operators against brute force on small tables that the tests build, odd rows included."""

import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from salescope.llm import dedup, hashing, licenses, lines, mixing, packing, quality, rows, simhash, toxicity, vectors, warc
from salescope.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, row long, fp string"
RNG = np.random.default_rng(3)
VOCABULARY = ["".join(RNG.choice(list("abcdefghijklmnoprstuvw"), RNG.integers(2, 9))) for _ in range(400)]


def sentence(n):
    return " ".join(RNG.choice(VOCABULARY, n))


def texts():
    """Prose made up for the tests, with exact and near copies, shared lines, null, empty and long texts."""
    base = ["\n".join(sentence(RNG.integers(8, 30)) for _ in range(RNG.integers(1, 5))) for _ in range(40)]
    near = [t.replace(t.split()[3], "changed", 1) for t in base[:12]]
    return [*base, *near, base[0], base[0].replace(" ", "  "), base[1].upper(), None, "", " ", "\n\n", "one", "é ñ ß", "漢字仮名交じり文の例文です", "x" * 5000, sentence(9000)]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    """A stored table with names that the operators use themselves, a null id and repeated rows."""
    rows = [(i, t, f"s{i % 4}" if i % 9 else None, "xx", 0, 7, "?") for i, t in enumerate(texts())]
    rows += [rows[2], rows[2], (None, "without id", "s1", None, None, None, None), (None, None, None, None, None, None, None)]
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def none(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("none") / "documents.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def rows_of(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def test_row_addresses_do_not_depend_on_how_the_table_is_cut(spark, docs):
    def addresses():
        again = spark.read.parquet(*docs.inputFiles())
        return sorted(map(str, again.select(*rows.row_address(again), "doc_id", "text").collect()))

    before = addresses()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10k")
    try:
        assert addresses() == before
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_exact_duplicates(docs, none):
    groups = defaultdict(list)
    for doc_id, text in rows_of(docs):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(doc_id)
    want = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    got = dedup.exact_duplicates(docs).collect()
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.keep_id, r.group_size, r.text_sha256)) for r in got)
    assert sum(r.kept for r in got) == len(groups)
    assert dedup.exact_duplicates(none).count() == 0


def test_spilled_groups_equal_those_in_memory():
    groups = [(b"%d" % (i % 700) * 50, (False, i, i), 1) for i in range(3000)]
    assert sorted(dedup.distinct_texts(groups, table_bytes=5000)) == sorted(dedup.distinct_texts(groups))


def plain_simhash(text):
    words = [w.encode().lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text)]
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[i + 1 :]:
            if linked(a, b):
                root[find(a)] = find(b)
    return {n: find(n) for n in nodes}


def test_simhash_components(docs, none):
    rows = [(i, plain_simhash(t)) for i, t in rows_of(docs)]
    root = components(sorted({fp for _, fp in rows}), lambda a, b: (a ^ b).bit_count() <= 2)
    smallest = {}
    for i, fp in rows:
        if i is not None:
            smallest[root[fp]] = min(i, smallest.get(root[fp], i))
    got = simhash.near_duplicates(docs).collect()
    assert sorted(map(str, ((i, fp, smallest.get(root[fp])) for i, fp in rows))) == sorted(str((r.doc_id, r.fp % (1 << 64), r.component_id)) for r in got)
    kept = simhash.keep_one_per_group(docs)
    assert kept.count() == len(set(root.values())) and kept.columns == docs.columns
    assert simhash.keep_one_per_group(none).count() == 0


@pytest.mark.parametrize("max_bits", [1, 2])
def test_links_of_a_crowded_family_connect_what_brute_force_connects(spark, max_bits):
    base = [int(x) for x in RNG.integers(0, 1 << 62, 3)]
    prints = sorted({b ^ sum(1 << int(i) for i in RNG.integers(0, 62, RNG.integers(0, 4))) for b in base for _ in range(120)})
    found = {frozenset(r) for r in simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fp long"), max_bits).collect()}
    assert all((min(x) ^ max(x)).bit_count() <= max_bits for x in found)
    want, got = (components(prints, f) for f in (lambda a, b: (a ^ b).bit_count() <= max_bits, lambda a, b: frozenset((a, b)) in found))
    assert len(set(want.values())) == len(set(got.values()))


def test_repeated_lines(docs, none):
    kept = lines.drop_repeated_lines(docs)
    assert kept.columns == docs.columns and kept.count() == docs.count()
    seen = [x for _, t in rows_of(kept) for x in t.split("\n") if x.strip()]
    grams = [frozenset(x[i : i + 5] for i in range(len(x) - 4)) for x in seen]
    assert len(seen) == len(set(seen))
    assert not [1 for i, a in enumerate(grams) for b in grams[i + 1 :] if a and len(a & b) >= 0.8 * len(a | b)]
    before = {x for _, t in rows_of(docs) for x in t.split("\n")}
    assert set(seen) <= before
    assert lines.drop_repeated_lines(none).count() == 0


def changed(line, at):
    return line[:at] + "#" + line[at + 1 :]


def jaccard(a, b):
    a, b = ({x[i : i + 5] for i in range(len(x) - 4)} for x in (a, b))
    return len(a & b) / len(a | b)


@pytest.mark.parametrize("blank", ["\t", ",", "", " "])
def test_lines_are_similar_whatever_separates_their_words(spark, blank):
    rng = np.random.default_rng(len(blank) + ord(blank or "a"))

    def made(n):
        return blank.join(rng.choice(VOCABULARY, n))

    pairs = []
    for words, edits in ((3, 1), (12, 1), (25, 2), (70, 5), (300, 20)):
        for _ in range(150):
            line = made(words)
            near = line
            for at in rng.choice(len(line), rng.integers(1, edits + 1), replace=False):
                near = changed(near, at)
            pairs.append((line, near))
    pairs = [pair for pair in pairs if jaccard(*pair) >= 0.8]
    assert len(pairs) > 500
    table = spark.createDataFrame([(x,) for pair in pairs for x in pair], "line string").withColumn("key", F.xxhash64("line"))
    keys = {r.line: r.key for r in table.collect()}
    found = {frozenset(r) for r in lines.similar_lines(table).collect()}
    assert np.mean([frozenset(map(keys.get, pair)) in found for pair in pairs]) >= 0.98


def test_near_copies_in_a_crowded_band_are_all_compared(spark):
    # keys 0 and 99 are the band's outermost lines and like no other; 1 to 98 are near copies in pairs
    words = [sentence(9) for _ in range(51)]
    texts = [words[49], *(x for w in words[:49] for x in (w, changed(w, 0))), words[50]]
    table = spark.createDataFrame(list(enumerate(texts)), "key long, line string")
    signatures = lines._signatures(table).groupBy("key").agg(F.min("sketch").alias("sketch"), F.lit(7).cast("long").alias("band"))
    bands = lines._bands(signatures)

    def left(links):
        pairs = lines._left_over(signatures, bands, spark.createDataFrame(links, "a long, b long"))
        return {tuple(r) for r in lines._verified(pairs, table, 0.8).collect()}

    assert left([]) == {(i, i + 1) for i in range(1, 98, 2)}
    assert left([(1, i) for i in range(2, 98)]) == {(97, 98)}


def test_bitmaps_leave_few_lines_of_a_crowded_band_to_compare(spark):
    # versions of one line that differ in several words each, most of them too much to count as the same
    rng = np.random.default_rng(5)
    base = list(rng.choice(VOCABULARY, 40))
    texts = set()
    for n in range(120):
        words = list(base)
        for at in rng.choice(len(words), 1 + n % 6, replace=False):
            words[at] = "".join(rng.choice(list("abcdefgh"), 7))
        texts.add(" ".join(words))
    table = spark.createDataFrame(list(enumerate(sorted(texts))), "key long, line string")
    signatures = lines._signatures(table).groupBy("key").agg(F.min("sketch").alias("sketch"), F.lit(7).cast("long").alias("band"))
    bands, no_links = lines._bands(signatures), spark.createDataFrame([], "a long, b long")
    every = {tuple(r) for r in lines._left_over(signatures, bands, no_links).collect()}
    left = {tuple(r) for r in lines._left_over(signatures, bands, no_links, table).collect()}
    line = dict(enumerate(sorted(texts)))
    alike = {(a, b) for a, b in every if jaccard(line[a], line[b]) >= 0.8}
    assert alike and alike <= left <= every
    assert len(left - alike) < 0.5 * len(every - alike)


def test_lines_with_a_match_are_listed_once(spark):
    # one band of 300 lines in families of two, whose sketches all match
    rows = [(7, key, 0, key // 2, key > 1) for key in range(300)] + [(8, 1000, 0, 1000, True), (8, 1001, -1, 1001, True)]
    rest = spark.createDataFrame(rows, "band long, key long, sketch long, root long, outside boolean")
    pairs = lines._within_bands(rest, F.lit(True)).select(F.explode(F.array("a", "b")).alias("key"))
    found = [r.key for r in lines._with_match(rest).collect()]
    assert sorted(found) == sorted({r.key for r in pairs.collect()}) == list(range(300))


def test_components_of_few_links_take_few_files(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40) if i % 10], "a long, b long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = connected_components(links)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {(r.node, r.root) for r in found.collect()} == {(i + 1, i // 10 * 10 + 1) for i in range(40) if i % 10}
    assert found.rdd.getNumPartitions() <= 2


def test_a_filter_keeps_all_wanted_rows_and_few_others(spark):
    rows = spark.range(20_000).select("id", F.xxhash64("id").alias("key"))
    for wanted in (rows.filter("id % 10 = 0"), rows.filter("id = 7"), rows.limit(0)):
        want = {r.id for r in wanted.collect()}
        found = {r.id for r in lines._among(rows, "key", wanted.select("key")).collect()}
        assert want <= found and len(found - want) <= 2_000


def test_counting_repeated_lines_moves_no_text(spark, docs, tmp_path, capsys):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines.deduplicated_lines(spark, str(tmp_path)).explain("formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    moved = [x for x in capsys.readouterr().out.split("\n\n") if ") Exchange" in x]
    assert moved and not [x for x in moved if "text#" in x]


def test_mix_meets_its_targets(docs, none):
    counts = mixing.mix_counts(docs).collect()
    assert sum(r.n_rows for r in counts) == docs.count()
    sources = {r.source: (r.source_size, r.target) for r in counts}
    assert sum(t for _, t in sources.values()) == pytest.approx(sum(s for s, _ in sources.values()))
    for source, (size, target) in sources.items():
        own = [r for r in counts if r.source == source]
        assert target <= 3 * size and all(0 <= r.copies <= 3 for r in own)
        assert abs(sum(r.copies * r["size"] * r.n_rows for r in own) - target) <= 2 * max(r["size"] * r.n_rows for r in own)
    assert sorted(counts, key=str) == sorted(mixing.mix_counts(docs.repartition(5)).collect(), key=str)
    assert mixing.take_mix(docs).count() == sum(r.copies * r.n_rows for r in counts)
    assert mixing.take_mix(none).count() == 0


def test_mix_keeps_columns_with_names_of_its_own(spark, docs, tmp_path):
    docs.withColumn("copies", F.lit("c")).withColumn("text_hash", F.lit("t")).write.parquet(str(tmp_path / "named"))
    named = spark.read.parquet(str(tmp_path / "named"))
    taken = mixing.take_mix(named)
    assert taken.columns == named.columns and taken.filter("copies = 'c' AND text_hash = 't'").count() == mixing.take_mix(docs).count() > 0


def test_packed_pieces_hold_every_token_once(docs, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack(docs, path, size=256).collect()
    by_sequence, streams = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_sequence[p.sequence_id].append((p.offset, p.length))
        streams[p.doc_id, p.doc_tokens].append((p.start, bytes(p.ids)))
    for parts in by_sequence.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))])
        assert [o for o, _ in sorted(parts)] == list(ends[:-1]) and ends[-1] <= 256
    for doc_id, text in rows_of(docs):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        found = dict(sorted(streams[doc_id, len(ids)]))
        assert b"".join(found.values()) == ids.tobytes() or doc_id is None
    assert packing.pack(none, path).count() == 0


def test_packing_holds_few_texts_and_words_at_once(monkeypatch):
    from tokenizers import Tokenizer

    parts = list(packing._parts([pa.record_batch({"text": [str(i) for i in range(n)]}) for n in (1000, 0, 3)]))
    assert [x for p in parts for x in p["text"].to_pylist()] == [str(i) for n in (1000, 3) for i in range(n)]
    assert max(p.num_rows for p in parts) <= 256
    monkeypatch.setattr(packing, "MAX_WORDS", 50)
    tokens, tokenizer = packing.WordTokens(packing.tokenizer_path()), Tokenizer.from_file(packing.tokenizer_path())
    # odd characters made up for the test
    for text in [*(" ".join(VOCABULARY[i::9]) for i in range(9)), "", "x" * 5000, "漢字 é ñ ß\tΣΑΣ", "e\u0301 \u0301x A\u0308\u00a0b \x00 \u200b 12,5% \U0001f600\U0001f44d\U0001f3fd don't"]:
        assert np.frombuffer(tokens.ids(text.encode()), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(tokens._known) <= 50


def test_archives_round_trip(spark, tmp_path):
    same = "<p>" + "same " * 300
    noise = "".join(map(chr, RNG.integers(32, 3000, 40_000)))
    rows = [(3, "http://a/ b\n", same), (1, "http://b", same), (2, None, None), (5, "http://c", ""), (6, "u", noise), (6, "u", noise), (None, "n", "no id"), (-4, "m", "\x1f\x8b\x08 WARC/1.1")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_pages(pages, str(tmp_path / "archives"))
    # ranges far shorter than a record: each record still has one owner
    got = warc.read_archives(spark, str(tmp_path / "archives"), range_bytes=100).collect()
    first = {"": 2, same: 1}
    want = [(i, len((h or "").encode()), None if first.get(h or "", i) == i else first[h or ""]) for i, _, h in rows]
    assert sorted(map(str, want)) == sorted(str((r.page_id, r.payload_bytes, r.refers_to)) for r in got)
    assert all(r.payload.decode() in [h or "" for _, _, h in rows] for r in got if r.record_type == "response")


def test_nearest_vectors(spark):
    centres = RNG.normal(size=(30, 24))
    data = [(i, [float(x) for x in centres[i % 30] + 0.4 * RNG.normal(size=24)]) for i in range(3000)]
    odd = [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [1.0]), (9004, [None] * 24), (None, [1.0] * 24), (9020, data[40][1])]
    table = spark.createDataFrame(data + odd, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in vectors.nearest(table, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    ids, points = np.array([*range(3000), 9020]), np.array([*(v for _, v in data), data[40][1]])
    hits = 0
    for q in np.flatnonzero(ids % 20 == 0):
        scores = (points * points[q]).sum(axis=1)
        scores[q] = -np.inf
        hits += len(set(ids[np.lexsort((ids, -scores))[:10]]) & set(got[ids[q]]))
    assert len(got) == 151 and all(len(x) == 10 for x in got.values()) and hits / 1510 >= 0.9
    assert vectors.nearest(table.filter("vec_id > 9000 and vec_id < 9005"), F.lit(True)).count() <= 1


def test_nearest_vectors_without_clusters_in_a_table_far_above_the_sample(spark):
    points = RNG.normal(size=(6000, 32))
    table = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    got = defaultdict(set)
    for r in vectors.nearest(table, F.col("vec_id") % 100 == 0, sample_size=300).collect():
        got[r.query_id].add(r.vec_id)
    scores = points[::100] @ points.T
    scores[np.arange(60), np.arange(0, 6000, 100)] = -np.inf
    hits = sum(len(got[100 * i] & set(np.argsort(-row)[:20])) for i, row in enumerate(scores))
    assert all(len(got[100 * i]) == 20 for i in range(60)) and hits / 1200 >= 0.99


def test_license_spans(spark):
    mit = licenses.NOTICES["mit"].replace("Software", "Program", 1)
    rows = ["all rights reserved ALL RIGHTS, reserved", "all rights are reserved", sentence(50) + " " + mit + " " + sentence(50), "cc", None, "CC-BY general public license"]
    found = {r.doc_id: r for r in licenses.scan(spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string")).collect()}
    assert [(s.start, s.label) for s in found[0].spans] == [(0, "reserved"), (3, "reserved")]
    assert not found[1].spans and not found[3].spans and found[4].n_words == 0
    assert [(s.start, s.label) for s in found[2].spans] == [(50, "mit")]
    assert [(s.start, s.label) for s in found[5].spans] == [(0, "cc-by"), (2, "gpl")]


def test_notices_of_related_licenses_are_told_apart(spark):
    cc, gpl = "This work is licensed under a Creative Commons Attribution{} 4.0 International License", "This work is licensed under the GNU {}General Public License, version {}"
    want = {
        cc.format(""): {"cc-by-4.0"},
        cc.format("-NonCommercial"): {"cc-by-nc-4.0-notice"},
        cc.format("-ShareAlike"): {"cc-by-sa-4.0"},
        cc.format("-NoDerivatives"): {"cc-by-nd-4.0"},
        cc.format("-NonCommercial-ShareAlike"): {"cc-by-nc-sa-4.0"},
        cc.format("-NonCommercial-NoDerivatives"): {"cc-by-nc-nd-4.0"},
        gpl.format("", 2): {"gpl-2.0-short"},
        gpl.format("", 3): {"gpl-3.0-short"},
        gpl.format("Lesser ", 3): set(),
        "Licensed under the Apache License, Version 1.1": set(),
        cc.format("").replace("This work", "This whole work"): {"cc-by-4.0"},
    }
    rows = [(i, f"{sentence(20)} {text} {sentence(20)}") for i, text in enumerate(want)]
    found = licenses.scan(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {r.doc_id: {s.label for s in r.spans if not s.exact} for r in found} == dict(enumerate(want.values()))


@pytest.mark.parametrize("piece_bytes", [40, 3_000, hashing.PIECE_BYTES])
def test_features_depend_on_the_text_alone(piece_bytes):
    features, weights = hashing.Features((3, 4), 16), np.random.default_rng(9).normal(size=1 << 16)
    some = [b"alpha beta", b"beta gamma", b"beta", b"", b"beta beta  beta\tbeta", *[(x or "").encode() for x in texts()], b"tab\tseparated\twords " * 300]
    alone = [features.bags([x])[0] for x in some]
    total, count = features.sums(some, weights, piece_bytes)
    assert count.tolist() == [n.sum() for _, n in alone] and np.allclose(total, [(weights[b] * n).sum() for b, n in alone])
    assert np.allclose(features.presence(some, weights, piece_bytes), [weights[b].sum() for b, _ in alone])
    for (buckets, counts), (want, n) in zip(features.bags(some, 7, piece_bytes), alone, strict=True):
        assert np.array_equal(buckets, want) and np.array_equal(counts, n)


def test_a_long_text_without_white_space_scores_the_same_at_any_piece_size():
    features, weights = hashing.Features((3, 4), 16), np.random.default_rng(9).normal(size=1 << 16)
    long = bytes(np.random.default_rng(1).integers(97, 123, 3 << 20, np.uint8))
    small, large = (features.sums([b"x y", long, b"z"], weights, size) for size in (1 << 12, 1 << 24))
    assert np.allclose(small[0], large[0]) and np.array_equal(small[1], large[1])


def test_quality_on_held_out_texts():
    good = [sentence(60).encode() for _ in range(300)]
    bad = [sentence(60).upper().replace(" ", "!! ").encode() for _ in range(100)]
    model = quality.train(good[:200] + bad[:70], [1] * 200 + [0] * 70)
    assert (model.score(good[200:]) >= 0.3).all() and (model.score(bad[70:]) < 0.3).all()
    assert 0 <= model.score([b""])[0] <= 1 and quality.train([], []).score([b"x"])[0] == 0.5


def test_severity_follows_the_amount_of_insults():
    insults = ["zounds", "knave", "varlet"]
    mild, harsh = ([f"{sentence(40)} {' '.join(RNG.choice(insults, n))} {sentence(40)}".encode() for _ in range(150)] for n in (1, 6))
    clean = [sentence(80).encode() for _ in range(900)]
    bags = hashing.Features(toxicity.LENGTHS, toxicity.BITS, lower=True).bags(clean[:600] + mild[:100] + harsh[:100])
    model = toxicity.train(bags, toxicity.grades_from_marks(bags, [0] * 600 + [1] * 200))
    assert np.mean(model.expected(clean[600:]) < 0.5) > 0.98 and np.mean(model.expected(mild[100:] + harsh[100:]) >= 0.5) > 0.9
    assert model.expected([b""])[0] < 0.5
