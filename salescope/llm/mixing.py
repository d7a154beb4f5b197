"""Mixing sources to target weights by pivotal dependent rounding.

A source's target divided by its size is the number of copies each of its documents should have. The
whole part is taken as it is; the fractional parts are rounded together so that their sum is kept. Two
documents at a time are paired and chance moves mass from one to the other until one holds a whole copy
or none; the other goes on to the next pair. Blocks of documents are rounded in parallel, each leaves at
most one document with a fraction, and those meet in the blocks of the next level, up to one block per
source. Within a block documents are paired in order of size, so words follow the copies closely.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.session import materialize

#: Relative weights, given to the sources in order of name and repeated.
WEIGHTS = (5, 2, 1)
#: No source is repeated more often than this.
MAX_COPIES = 3
#: Documents rounded together.
BLOCK = 256
#: One copy in the whole numbers that carry fractions exactly.
ONE = 1 << 40


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Adds ``target`` to (source, source_size): the total size shared out by weight.

    No target exceeds ``max_copies`` times its source; what a full source leaves is shared by weight among
    the others. All targets are then min(limit, level * weight) for one level, which is the largest of the
    levels found by filling sources in order of limit per weight. One row per source passes one window.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    limits = sizes.withColumn("weight", weight.cast("double")).withColumn("limit", F.col("source_size") * F.lit(float(max_copies)))
    filled = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = filled.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = limits.withColumn("level", left / open_weight)
    return levels.withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight"))).drop("weight", "limit", "level")


#: Folds the fractions of a block's documents. ``at`` is the document that still holds a fraction, ``part``
#: that fraction, ``ones`` the documents that got a whole copy.
_ROUND = f"""
aggregate(units,
  named_struct('i', 0, 'at', -1, 'part', 0L, 'ones', cast(array() as array<int>)),
  (s, x) -> CASE
    WHEN s.part + x.part < {ONE}L THEN named_struct(
      'i', s.i + 1, 'at', IF(x.draw * (s.part + x.part) < x.part, s.i, s.at), 'part', s.part + x.part, 'ones', s.ones)
    WHEN x.draw * (2 * {ONE}L - s.part - x.part) < {ONE}L - s.part THEN named_struct(
      'i', s.i + 1, 'at', s.at, 'part', s.part + x.part - {ONE}L, 'ones', array_append(s.ones, s.i))
    ELSE named_struct(
      'i', s.i + 1, 'at', s.i, 'part', s.part + x.part - {ONE}L, 'ones', array_append(s.ones, s.at))
  END)
"""


def _round_blocks(units: DataFrame, level: int, seed: int) -> DataFrame:
    """One level of the tree: ``copies`` grows by the whole copies won, ``part`` is what is left over."""
    draw = F.pmod(F.xxhash64(F.lit(seed + level), "doc_id", "text_hash"), F.lit(ONE)) / F.lit(float(ONE))
    kept = [c for c in units.columns if c not in ("source", "block")]
    member = F.struct((-F.col("size")).alias("largest_first"), "text_hash", *[c for c in kept if c != "text_hash"], draw.alias("draw"))
    blocks = units.groupBy("source", "block").agg(F.sort_array(F.collect_list(member)).alias("units"))
    rounded = blocks.withColumn("state", F.expr(_ROUND)).select("source", "block", "state", F.posexplode("units").alias("i", "unit"))
    won = F.array_contains("state.ones", F.col("i")).cast("long")
    left = F.when(F.col("i") == F.col("state.at"), F.col("state.part")).otherwise(F.lit(0).cast("long"))
    new = {"copies": F.col("unit.copies") + won, "part": left}
    return rounded.select("source", F.floor(F.col("block") / BLOCK).alias("block"), *[new.get(c, F.col(f"unit.{c}")).alias(c) for c in kept])


def mix_counts(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 11) -> DataFrame:
    """How often the mix takes each document of ``docs`` (doc_id, source, text).

    Returns doc_id, source, text_hash, n_rows, size (words), source_size, target (of the source) and
    copies. Rows equal in all of id, source and text are one unit of ``n_rows`` rows that share the
    decision. Null sources are one source, the last. Documents without words get copies like others but
    add nothing. The result depends only on the rows and the seed, not on how they are stored.
    """
    units = materialize(
        docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), word_count(F.col("text")).alias("size"))
        .groupBy("doc_id", "source", "text_hash", "size")
        .agg(F.count("*").alias("n_rows"))
    )
    sizes = units.groupBy("source").agg(F.sum(F.col("size") * F.col("n_rows")).alias("source_size"), F.count("*").alias("n_units"))
    sources = materialize(source_targets(sizes, weights, max_copies)).withColumnRenamed("source", "of_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    # a hair's breadth below a whole copy counts as the whole copy
    mass = F.round(rate * F.lit(float(ONE))).cast("long")
    level = (
        units.join(sources, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("mass", mass)
        .withColumn("copies", F.expr(f"mass div {ONE}L"))
        .withColumn("part", F.expr(f"mass % {ONE}L"))
        .withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), F.ceil(F.col("n_units") / BLOCK)))
        .drop("mass", "of_source", "n_units")
    )
    blocks = -(-(sources.agg(F.max("n_units")).first()[0] or 0) // BLOCK)
    done, depth = [level.filter("part = 0")], 0
    level = level.filter("part > 0")
    while True:
        level = materialize(_round_blocks(level, depth, seed))
        done.append(level.filter("part = 0"))
        level = level.filter("part > 0")
        if blocks <= 1:
            break
        blocks, depth = -(-blocks // BLOCK), depth + 1
    # at most one document per source still holds a fraction: chance decides alone
    last = F.pmod(F.xxhash64(F.lit(seed - 1), "doc_id", "text_hash"), F.lit(ONE)) < F.col("part")
    done.append(level.withColumn("copies", F.col("copies") + last.cast("long")))
    columns = ["doc_id", "source", "text_hash", "n_rows", "size", "source_size", "target", "copies"]
    return reduce(DataFrame.unionByName, [d.select(*columns) for d in done])


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents: doc_id, size, source_size, target, taken (words, repeats counted), copies, source."""
    counts = mix_counts(spark.read.parquet(f"{folder}/documents.parquet"))
    rows = counts.withColumn("_", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n_rows"))))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "source")


def take_mix(docs: DataFrame) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it; columns unchanged."""
    counts = mix_counts(docs).filter("copies > 0").select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("text_hash").alias("_text_hash"), F.col("copies").alias("_copies"))
    rows = docs.withColumn("_hash", F.xxhash64("text"))
    same = (F.col("_hash") == F.col("_text_hash")) & F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
    return rows.join(counts, same).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies")))).select(*docs.columns)
