"""Mixing sources to target weights.

Every source gets a target share of words. The documents are dealt into shards; in each
shard the targets are turned into whole numbers of equal blocks by highest quotients
(Sainte-Laguë), so that the shards' quotas add up to the targets without bias. A source's
documents then stand in a seeded random order within the shard, and as many blocks of
words as the quota says are taken from the front, over again once all are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termlens.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Documents are first counted in this many cells, which are then joined into shards.
CELLS = 16384


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size`` (one row per source).

    In code-point order, null last, the sources take ``weights`` in turn and share the sum
    of all sizes accordingly. No target exceeds ``most`` times its source's size; what is
    beyond goes to the other sources by weight.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    place = ((F.row_number().over(order) - 1) % len(weights)).cast("int")
    sizes = sizes.withColumn("weight", F.get(cycle, place)).withColumn("cap", most * F.col("source_size"))
    # Sources reach their caps in the order of cap by weight. The level is the words per
    # weight that the sources from here on get when all before them stand at their caps.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    before, onward = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    sizes = sizes.withColumn("level", level).withColumn("place", F.row_number().over(by_cap))
    below_cap = F.when(F.col("cap") >= F.col("level") * F.col("weight"), F.struct("place", "level"))
    sizes = sizes.withColumn("level", F.min(below_cap).over(everything)["level"])
    target = F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
    return sizes.select("source", "source_size", target.alias("target"))


def _quotas(cells: DataFrame, targets: DataFrame, block_words: int) -> DataFrame:
    """``shard, source, source_size, target, shard_size, quota``: the blocks each source gives in each shard."""
    shares = cells.join(targets, cells["source"].eqNullSafe(targets["source"])).select(
        "shard", cells["source"], "source_size", "target", "shard_size",
        F.when(F.col("source_size") > 0, F.col("target") * F.col("shard_size") / F.col("source_size")).otherwise(0.0).alias("share"),
    )
    shard = Window.partitionBy("shard")
    shares = (
        shares.withColumn("blocks", F.round(F.sum("share").over(shard) / block_words))
        .withColumn("part", F.coalesce(F.try_divide("share", F.sum("share").over(shard)), F.lit(0.0)))
        # Rounding n sources moves the divisor so little that a source's seats stay within
        # ``near`` of its exact part; only the seats in that range are contested.
        .withColumn("near", F.ceil(F.col("part") * F.count("*").over(shard) / 2 + 0.5) + 1)
        .withColumn("exact", F.floor(F.col("part") * F.col("blocks")))
        .withColumn("sure", F.greatest(F.lit(0), F.col("exact") - F.col("near")))
        .withColumn("open", F.col("blocks") - F.sum("sure").over(shard))
    )
    seats = shares.withColumn("seat", F.explode(F.sequence(F.col("sure") + 1, F.col("exact") + F.col("near") + 1)))
    highest = Window.partitionBy("shard").orderBy(F.desc(F.col("share") / (2 * F.col("seat") - 1)), F.asc_nulls_last("source"), "seat")
    won = F.count_if((F.col("rank") <= F.col("open")) & (F.col("share") > 0))
    return (
        seats.withColumn("rank", F.row_number().over(highest))
        .groupBy("shard", "source", "source_size", "target", "shard_size")
        .agg((F.first("sure") + won).alias("quota"))
    )


def mix_sources(docs: DataFrame, keep: Sequence[str], weights: Sequence[float] = (1, 2, 3), most: int = 3,
                block_words: int = 16, shard_words: int = 500_000, seed: int = 42) -> DataFrame:
    """``row, size, source_size, target, taken`` for each row of ``docs`` (``doc_id, text, source``).

    ``row`` holds the columns named in ``keep``. ``size`` counts the text's words and
    ``taken`` those that the mix takes: 0, some from the start, all, or all more than once,
    up to ``most`` times. A null or empty text has none. Rows repeated in ``docs`` count
    each on their own. The same input and seed give the same mix.
    """
    rows = docs.select(
        F.struct(*keep).alias("row"), "source",
        # A null source and an empty one differ, also as a key.
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    )
    cell = F.pmod("draw", F.lit(CELLS))
    cells = stored(rows.groupBy("source", cell.alias("cell")).agg(F.sum("size").alias("size")), "mix-cells")
    sizes = cells.groupBy("source").agg(F.sum("size").alias("source_size"))
    words = cells.agg(F.sum("size")).first()[0] or 0
    shards = min(CELLS, 1 + words // shard_words)

    def shard(cell: Column | str) -> Column:
        return F.pmod(cell, F.lit(shards)).alias("shard")

    cells = cells.groupBy(shard("cell"), "source").agg(F.sum("size").alias("shard_size"))
    quotas = _quotas(cells, source_targets(sizes, weights, most), block_words).select(
        "shard", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"),
        "source_size", "target", "shard_size", (F.col("quota") * block_words).alias("words"),
    )
    order = Window.partitionBy("shard", "key").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.select("*", shard(cell)).withColumn("start", F.coalesce(F.sum("size").over(order), F.lit(0)))
    words = F.least(F.col("words"), most * F.col("shard_size"))
    passes = F.when(F.col("shard_size") > 0, F.floor(words / F.col("shard_size"))).otherwise(0)
    rest = F.greatest(F.lit(0), F.least("size", words - passes * F.col("shard_size") - F.col("start")))
    return placed.join(quotas, ["shard", "key"]).select(
        "row", "size", "source_size", "target", (passes * F.col("size") + rest).cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame, seed: int = 42, **options) -> DataFrame:
    """The mix as documents, with the columns of ``docs``: each comes as often as it is taken.

    No text is changed. Where the mix takes a part of a document, a seeded draw decides
    whether it comes once more, with that part as its chance, so that the sources still come
    near their targets. Null and empty texts have no words to give and are left out.
    """
    mix = mix_sources(docs, docs.columns, seed=seed, **options).where("taken > 0")
    chance = F.pmod(F.xxhash64(F.lit(seed), "row.doc_id", "taken"), F.lit(1 << 20)) / (1 << 20)
    copies = F.floor(F.col("taken") / F.col("size") + chance).cast("int")
    return mix.select("row", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")


def corpus_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by the weights 1, 2, 3 in turn takes."""
    mix = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"), ["doc_id"])
    return mix.select("row.doc_id", "size", "source_size", "target", "taken")
