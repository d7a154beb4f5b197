"""License scan by diagonal voting.

Every pair of neighbouring words in a document is hashed and joined to the places where license texts
hold the same pair. A true copy puts its matches on one diagonal: document position minus template
position stays the same. Votes are counted per diagonal, neighbouring diagonals are merged where a word
was added or lost, and a span counts if it holds enough of the template and little else. The few words that
tell one license from another, such as a modifier or a version, must all be there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from salescope.llm.hashing import text_bytes
from salescope.session import ship_package

#: Phrases that must stand word for word, with the labels they give.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices that may be slightly reworded, with the labels they give.
NOTICES = {
    "apache-2.0-short": "Licensed under the Apache License, Version 2.0",
    "apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
        OF ANY KIND, either express or implied.""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer.""",
    "gpl-notice": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation""",
    "gpl-3.0-short": "This work is licensed under the GNU General Public License, version 3",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "gpl-2.0-short": "This work is licensed under the GNU General Public License, version 2",
}

#: Wording that a span must hold in full to count as this notice.
TELLING = {
    "apache-2.0-short": ("Apache License", "Version 2.0"),
    "apache-2.0": ("Apache License", "Version 2.0"),
    "gpl-notice": ("GNU General Public License",),
    "gpl-3.0-short": ("GNU General Public License", "version 3"),
    "gpl-2.0-short": ("GNU General Public License", "version 2"),
    "cc-by-4.0": ("Creative Commons Attribution 4.0",),
    "cc-by-nc-4.0": ("CC BY-NC 4.0",),
}

for _name, _terms in {
    "cc-by-nc-4.0-notice": "NonCommercial",
    "cc-by-sa-4.0": "ShareAlike",
    "cc-by-nd-4.0": "NoDerivatives",
    "cc-by-nc-sa-4.0": "NonCommercial-ShareAlike",
    "cc-by-nc-nd-4.0": "NonCommercial-NoDerivatives",
}.items():
    NOTICES[_name] = f"This work is licensed under a Creative Commons Attribution-{_terms} 4.0 International License"
    TELLING[_name] = (f"Creative Commons Attribution-{_terms} 4.0",)

#: Share of a notice's word pairs that a span must hold, and by how many words its diagonals may shift.
NEEDED, SHIFT = 0.8, 3

#: Lower-cases A-Z and turns ASCII characters other than letters and digits into spaces.
_WORDS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in bytes(range(256)).lower())
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Joined once per document, so that documents without a match stay in the result.
_DOCUMENT = 0


def pair_hashes(text: bytes) -> np.ndarray:
    """One hash per word, of the word and its successor; the last word stands alone."""
    words = text.translate(_WORDS).split()
    single = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    following = np.append(single[1:], np.uint64(0))
    return ((single ^ (single >> np.uint64(29))) * _MIX + following).view(np.int64)


def _hashes(text: Column) -> Column:
    @F.arrow_udf("array<long>")
    def of(column: pa.Array) -> pa.Array:
        found = [pair_hashes(x) for x in text_bytes(column)]
        ends = np.cumsum([0, *map(len, found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*found, np.zeros(0, np.int64)])))

    return of(text)


def _templates() -> tuple[list[tuple], list[tuple]]:
    pairs, labels = [(_DOCUMENT, -1, 0, 0)], []
    for number, (text, label, exact) in enumerate([*((t, name, True) for t, name in PHRASES.items()), *((t, name, False) for name, t in NOTICES.items())]):
        hashes = pair_hashes(text.encode())[:-1]
        telling = [] if exact else [int(h) for words in TELLING.get(label, ()) for h in pair_hashes(words.encode())[:-1]]
        bits = {h: 1 << i for i, h in enumerate(telling)}
        pairs += [(int(h), number, i, bits.get(int(h), 0)) for i, h in enumerate(hashes)]
        labels.append((number, label, exact, len(hashes), 0 if exact else SHIFT, 1.0 if exact else NEEDED, sum(bits.values())))
    return pairs, labels


def scan(docs: DataFrame) -> DataFrame:
    """Find license phrases and notices in every row of ``docs`` (doc_id, text).

    Returns doc_id, n_words and ``spans``: an array of (start, words, label, exact, share), start counted in
    words from 0; it is empty where nothing is found. Null texts have no words; repeated ids are separate rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    pairs, labels = _templates()
    # both tables hold the constants above only
    pairs = F.broadcast(spark.createDataFrame(pairs, "hash long, template int, at int, bit long"))
    labels = F.broadcast(spark.createDataFrame(labels, "template int, label string, exact boolean, pairs int, shift int, needed double, telling long"))
    words = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", _hashes(F.col("text")).alias("hashes"))
    placed = words.select("row", "doc_id", F.size("hashes").alias("n_words"), F.posexplode(F.concat("hashes", F.array(F.lit(_DOCUMENT).cast("long")))).alias("pos", "hash"))
    votes = (
        placed.join(pairs, "hash")
        .groupBy("row", "doc_id", "n_words", "template", (F.col("pos") - F.col("at")).alias("diagonal"))
        .agg(F.count("*").alias("votes"), F.min("pos").alias("first"), F.max("pos").alias("last"), F.bit_or("bit").alias("told"))
        .join(labels, "template", "left")
    )
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > F.col("shift"), F.lit(True))
    spans = (
        votes.withColumn("apart", apart.cast("int"))
        .withColumn("group", F.sum("apart").over(along))
        .groupBy("row", "doc_id", "n_words", "template", "group", "label", "exact", "pairs", "needed", "telling")
        .agg(F.sum("votes").alias("votes"), F.min("first").alias("start"), F.max("last").alias("last"), F.bit_or("told").alias("told"))
    )
    length = F.col("last") - F.col("start") + 1
    share = F.least(F.lit(1.0), F.col("votes") / F.greatest("pairs", length))
    span = F.struct("start", (length + 1).alias("words"), "label", "exact", share.alias("share"))
    found = F.collect_list(F.when(F.col("label").isNotNull() & (share >= F.col("needed")) & (F.col("told") == F.col("telling")), span))
    return spans.groupBy("row", "doc_id", "n_words").agg(F.sort_array(found).alias("spans")).drop("row")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """License wording of all documents, one row each: places of the exact phrases, labels and a score.

    The score is the largest share of a phrase or notice found: 1 for every exact phrase, 0 for nothing.
    """
    found = scan(spark.read.parquet(f"{folder}/documents.parquet"))
    exact = F.filter("spans", lambda s: s["exact"])
    starts = F.transform(exact, lambda s: s["start"])

    def joined(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        joined(exact).alias("base_labels"),
        joined(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )
