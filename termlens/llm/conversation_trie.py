"""The trie of turns that conversations have in common at their start.

A node stands for one sequence of first turns, told apart by a 128-bit digest. Most
prefixes are held by one conversation alone, and a count-min sketch of all digests proves
it for nearly all of these: where it counts one, the node is complete as it stands. Only
prefixes that may be shared are shuffled and grouped.

Conversations may be of any length. Their turns are sorted over all partitions, and what a
conversation adds up to by the end of one partition is carried on to the next, so no task
has to hold one whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from termlens.llm.storage import stored

#: Cells in each row of the sketch, one bit each once counted: 2 rows of 16 MB at most.
SKETCH_CELLS = 1 << 27
SKETCH_ROWS = 2


def _with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch | None]]:
    before = None
    for batch in batches:
        if batch.num_rows:
            if before is not None:
                yield before, batch
            before = batch
    if before is not None:
        yield before, None


def running_totals(rows: DataFrame, order: Sequence[str], sums: Sequence[str] = (), xors: Sequence[str] = ()) -> DataFrame:
    """``rows`` plus ``place`` (from 1 on in each ``conv_id``, by ``order``), ``last`` and running totals.

    ``sum_x`` and ``xor_x`` combine a long column ``x`` from the conversation's first row to
    this one. No ``conv_id`` may be null.
    """
    names = ["place", *(f"sum_{name}" for name in sums), *(f"xor_{name}" for name in xors)]
    combine = [np.add] * (1 + len(sums)) + [np.bitwise_xor] * len(xors)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, so_far = None, [0] * len(names)
        for batch, following in _with_next(batches):
            key = batch.column("conv_id").to_numpy()
            new = np.append(key[0] != conversation, key[1:] != key[:-1])
            first = np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
            going_on = np.cumsum(new) == 0
            columns = [np.ones(len(key), np.int64), *(batch.column(name).to_numpy() for name in (*sums, *xors))]
            totals = []
            for values, add, before in zip(columns, combine, so_far, strict=True):
                through = add.accumulate(values)
                take = np.subtract if add is np.add else np.bitwise_xor
                total = take(through, take(through, values)[first])
                totals.append(np.where(going_on, add(total, before), total))
            last = np.append(key[1:] != key[:-1], following is None or following.column("conv_id")[0].as_py() != key[-1])
            conversation, so_far = key[-1], [total[-1] for total in totals]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *map(pa.array, totals), pa.array(last)], names=[*batch.schema.names, *names, "last"])

    ranged = rows.repartitionByRange("conv_id", order[0]).sortWithinPartitions("conv_id", *order)
    ranged = ranged.withColumn("part", F.spark_partition_id().cast("long"))
    schema = StructType(ranged.schema.fields + [StructField(name, LongType()) for name in names] + [StructField("last", BooleanType())])
    local = stored(ranged.mapInArrow(scan, schema), "running-totals")
    # A partition can only start in the midst of one conversation, so few rows are carried.
    ends = local.where("last").select("conv_id", "part", *names)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda name: (F.bit_xor if name.startswith("xor_") else F.sum)(name).over(earlier)
    carried = ends.select("conv_id", "part", F.lead("part").over(Window.partitionBy("conv_id").orderBy("part")).isNotNull().alias("goes_on"),
                          *(total(name).alias(f"before_{name}") for name in names))
    carried = stored(carried.where("goes_on or before_place is not null"), "carried")
    joined = local.join(F.broadcast(carried), ["conv_id", "part"], "left")
    after = lambda name: F.coalesce(F.col(name).bitwiseXOR(F.col(f"before_{name}")) if name.startswith("xor_")
                                    else F.col(name) + F.col(f"before_{name}"), F.col(name))
    return joined.select(*rows.columns, *(after(name).alias(name) for name in names),
                         (F.col("last") & ~F.coalesce("goes_on", F.lit(False))).alias("last"))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, place, role, text``: each conversation's turns, numbered from 1 in order of ``turn``.

    A null ``turn`` comes first, and turns with one number are ordered by role and text. A
    null role or text becomes empty. Rows without a ``conv_id`` belong to no conversation.
    """
    empty = F.lit("")
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    return running_totals(turns, ["turn", "role", "text"]).select("conv_id", "place", "role", "text")


def _maybe_shared(prefixes: DataFrame, nodes: Sequence[str]):
    """A function that tells whether more than one conversation may hold the prefix of a digest.

    False is certain. The sketch has some 16 cells for each prefix, within its fixed size.
    Larger tables fill it, and then more prefixes are grouped that needn't be.
    """
    cells = min(SKETCH_CELLS, 1 << max(15, (16 * prefixes.count()).bit_length()))
    # Cells count from 1, as Spark's bitmaps do.
    places = lambda digest: [F.pmod(F.xxhash64(F.lit(row), *digest), F.lit(cells)) + row * cells + 1 for row in range(SKETCH_ROWS)]
    counted = prefixes.select(F.explode(F.array(*places(nodes))).alias("cell")).groupBy("cell").count().where("count > 1")
    bits = counted.groupBy(F.bitmap_bucket_number("cell").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits"))
    seen = np.zeros(SKETCH_ROWS * cells // 8, np.uint8)
    for row in bits.toLocalIterator():
        seen[(row["bucket"] - 1) * 4096 : row["bucket"] * 4096] = np.frombuffer(row["bits"], np.uint8)
    seen = prefixes.sparkSession.sparkContext.broadcast(seen)

    @F.pandas_udf("boolean")
    def shared(first: pd.Series, second: pd.Series) -> pd.Series:
        cells = np.stack([first, second]) - 1
        return pd.Series((seen.value[cells >> 3] >> (cells & 7) & 1).all(axis=0))

    return lambda *digest: shared(*places(digest))


def _ends_digests(ends: DataFrame) -> DataFrame:
    """``a, b, ends_sha256`` for each node where conversations end, from ``a, b, conv_id``.

    The numbers are joined in sorted pieces by many tasks. One then feeds a node's pieces
    to the hash in turn, never holding more than a batch of them.
    """

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for n, batch in enumerate(batches):
            ids = batch["conv_id"].astype(str).groupby([batch["a"], batch["b"]], sort=False).agg(",".join)
            yield ids.rename("ids").reset_index().assign(part=batch["part"].iloc[0], n=n)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(batch["a"], batch["b"], batch["ids"], strict=True):
                if (a, b) == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=["a", "b", "ends_sha256"])

    ranged = ends.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
    pieces = ranged.withColumn("part", F.spark_partition_id()).mapInPandas(joined, "a long, b long, ids string, part int, n int")
    return pieces.repartition("a", "b").sortWithinPartitions("a", "b", "part", "n").mapInPandas(hashed, "a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the trie of ``turns`` (``conv_id, place, role, text``, numbered from 1).

    ``conversations`` (``conv_id``, each once) may name some that have no turns; they end at
    the root, the node of depth 0 that all share. A node is named by its depth and by
    ``conv_id``, the smallest of its ``n_convs`` conversations; ``parent_conv_id`` is that
    of the node above, null for the root. ``n_children`` are the nodes right below and
    ``n_leaves`` the childless ones in the subtree, the node included. ``saved_tokens`` are
    the characters that storing shared turns once saves there. ``ends_sha256`` is the
    SHA-256 of the conversations that end at the node, ascending and comma-joined. Equal
    conversations share all nodes. An empty table has no nodes.
    """
    empty = hashlib.sha256(b"").hexdigest()
    hashed = turns.select(
        "conv_id", "place", F.length("text").cast("long").alias("size"),
        *(F.xxhash64(F.lit(seed), "place", "role", "text").alias(name) for seed, name in enumerate("ab")))
    prefixes = running_totals(hashed.withColumnRenamed("place", "at"), ["at"], ["size"], ["a", "b"]).select(
        "conv_id", F.col("place").alias("depth"), F.col("xor_a").alias("a"), F.col("xor_b").alias("b"), "last",
        F.col("xor_a").bitwiseXOR(F.col("a")).alias("above_a"), F.col("xor_b").bitwiseXOR(F.col("b")).alias("above_b"),
        (F.col("sum_size") - F.col("size")).alias("start"), F.col("sum_size").alias("stop"))
    maybe_shared = _maybe_shared(prefixes, ["a", "b"])
    root = F.col("depth") == 1
    prefixes = stored(prefixes.select("*", maybe_shared("a", "b").alias("shared"),
                                      (root | maybe_shared("above_a", "above_b")).alias("above_shared")), "prefixes")

    # Every conversation passes the root.
    started = prefixes.where("depth = 1").select("conv_id")
    silent = started.limit(0) if conversations is None else conversations.select("conv_id").join(started, "conv_id", "left_anti")
    at_root = started.withColumn("last", F.lit(False)).unionByName(silent.withColumn("last", F.lit(True)))
    zero = F.lit(0).cast("long")
    at_root = at_root.select("conv_id", zero.alias("depth"), zero.alias("a"), zero.alias("b"), "last", F.lit(None).cast("long").alias("above_a"),
                             F.lit(None).cast("long").alias("above_b"), zero.alias("start"), zero.alias("stop"))
    passed = prefixes.where("shared").drop("shared", "above_shared").unionByName(at_root)
    alone = prefixes.where("not shared")

    node = ["a", "b"]
    grouped = stored(passed.groupBy(*node).agg(
        F.min("conv_id").alias("first"), F.count("*").alias("n_convs"), F.first("depth").alias("depth"),
        F.first("above_a").alias("above_a"), F.first("above_b").alias("above_b")), "shared-prefixes")
    # Below a shared node, some prefixes are held by one conversation: its tail starts there.
    tails = alone.where("above_shared")
    below = grouped.select("above_a", "above_b").unionByName(tails.select("above_a", "above_b"))
    children = below.groupBy(F.col("above_a").alias("a"), F.col("above_b").alias("b")).agg(F.count("*").alias("n_children"))
    grouped = stored(grouped.join(children, node, "left").fillna(0, ["n_children"]), "nodes-with-children")

    # A conversation that is first at a node is first from there on. So what its turns before that
    # place hold is stored with another, and its end counts as a leaf if it is first there too.
    known = passed.join(grouped.select(*node, "first", "n_children"), node)
    own = known.groupBy("conv_id").agg(
        F.max(F.when(F.col("conv_id") != F.col("first"), F.col("stop")).otherwise(0)).alias("shared_size"),
        F.max((F.col("last") & (F.col("conv_id") == F.col("first")) & (F.col("n_children") == 0)).cast("int")).alias("leaf"))
    own = own.join(alone.where("last").select("conv_id", F.lit(1).alias("tail")), "conv_id", "left")
    sums = passed.join(own, "conv_id").groupBy(*node).agg(
        F.sum(F.coalesce("tail", "leaf")).cast("long").alias("n_leaves"),
        F.sum(F.greatest(F.lit(0), F.col("shared_size") - F.col("start"))).cast("long").alias("saved_tokens"))

    names = grouped.select(F.col("a").alias("above_a"), F.col("b").alias("above_b"), F.col("first").alias("parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    several = (
        grouped.join(sums, node).join(names, ["above_a", "above_b"], "left")
        .join(_ends_digests(passed.where("last").select(*node, "conv_id")), node, "left")
        .withColumn("conv_id", F.col("first")).fillna(empty, ["ends_sha256"])
        # The sketch may doubt a prefix whose parent it has proved to be held by one conversation.
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", F.when(F.col("depth") > 0, F.col("first")))).select(*columns)
    )
    one = F.lit(1).cast("long")
    single = alone.select(
        "*", one.alias("n_convs"), F.when(F.col("last"), 0).otherwise(1).cast("long").alias("n_children"), one.alias("n_leaves"),
        zero.alias("saved_tokens"), F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(empty).alias("ends_sha256"))
    within = single.where("not above_shared").withColumn("parent_conv_id", F.col("conv_id"))
    starts = single.where("above_shared").join(names, ["above_a", "above_b"], "left")
    return several.unionByName(within.select(*columns)).unionByName(starts.select(*columns))
