"""A bounded sample of labelled documents for training a model on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents of which the models never learn the label: crc32 of the id, as text, divides by this.
HOLD_OUT_EVERY = 5


def held_out(doc_id: Column) -> Column:
    """True for the fold that no model learns from (and for a null id, which has no label)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % HOLD_OUT_EVERY == 0, F.lit(True))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, max_docs: int, max_bytes: int) -> tuple[list[bytes], list[int]]:
    """Texts and labels of about ``max_docs`` labelled documents outside the held-out fold.

    Documents are chosen by a hash of their id, so reruns agree. Rows without a label, and ids with
    contradicting labels, are left out. ``max_bytes`` bounds the texts together: one document may hold
    a hundredth of it, longer ones are scored like any other but not learned from.
    """
    known = (
        labels.select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label"))
        .filter(~held_out(F.col("labelled_id")) & F.col("label").isNotNull())
        .groupBy("labelled_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
    )
    total = known.count()
    parts = 1 << 20
    share = parts if total <= max_docs else parts * max_docs // total
    chosen = known.filter(F.pmod(F.xxhash64("labelled_id"), F.lit(parts)) < share)
    longest = max(1, max_bytes // 100)
    rows = (
        docs.select("doc_id", "text")
        .filter(F.octet_length("text") <= longest)
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
        .select("doc_id", "label", F.encode("text", "UTF-8").alias("text"))
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("text", "ascending")])
    )
    texts, marks, held = [], [], 0
    for text, mark in zip(rows["text"].to_pylist(), rows["label"].to_pylist(), strict=True):
        held += len(text)
        if held > max_bytes:
            break
        texts.append(text)
        marks.append(mark)
    return texts, marks
