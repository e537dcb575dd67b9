"""Shard documents with balanced label propagation, co-locating linked documents in evenly sized shards.

The method follows Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs"
(2013). Linked documents start out evenly distributed. Each iteration uses joins to find the shard that
holds most of each document's neighbours, and quotas admit the best moves that fit a shard's capacity,
counting space freed by outgoing moves. Unlinked documents are then used to even out the shard loads.

All processing is Spark SQL over ids and sizes. Only aggregates are collected to the driver; their number
depends on the shard and shuffle partition counts. Every iteration is materialized to shared storage.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    lit,
    log2,
    pmod,
    shiftright,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from countrymart.functions.arrays import array_literal
from countrymart.operators.joins import HotKeys, lookup
from countrymart.operators.reshape import union_all
from countrymart.sources.scratch import materialize, materialize_with_metrics

# Moves with similar scores are admitted in buckets: about this many across all shard pairs, at least one per pair.
_MOVE_BUCKETS = 2048


def link_duplicates(docs: DataFrame, key_cols: list[str]) -> DataFrame:
    """Link each duplicate's ``doc_id`` to the smallest id with the same non-null values in ``key_cols``."""
    groups = docs.groupBy(*key_cols).agg(
        F.min("doc_id").alias("other_id"), count("*").alias("copies")
    )
    return lookup(docs, groups.filter("copies > 1"), key_cols, "inner").select(
        "doc_id", "other_id"
    )


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    shards: int = 8,
    slack: float = 0.01,
    most_passes: int = 20,
) -> DataFrame:
    """Assign each row of ``docs`` (``doc_id``, ``size``) a ``shard`` and a consecutive ``slot`` in it, both 0-based.

    ``links`` has two id columns. Links are undirected and deduplicated, and links to null or unknown ids are
    ignored. No move takes a shard above ``1 + slack`` times the mean size. ``docs`` is scanned several times,
    so pass a materialized table without text columns. The result does not depend on input partitioning.

    Every row is assigned, and a null size counts as 0. Rows that share a linked id move together, and a null
    id has no links. Existing ``shard`` or ``slot`` columns are replaced.
    """
    rows = docs.select(
        col("doc_id").alias("node"),
        zeroifnull("size").cast("bigint").alias("size"),
        struct("*").alias("row"),
    ).withColumn("order", xxhash64("node", "size"))
    src, dst = map(col, links.columns)
    symmetric_links = links.filter(src != dst).select(
        stack(lit(2), src, dst, dst, src).alias("node", "neighbour")
    )
    edges = materialize(symmetric_links.distinct(), "edges")
    degrees = edges.groupBy("node").agg(count("*").alias("degree"))
    rows = lookup(rows, degrees, ["node"])
    rows, (total_size, row_count) = materialize_with_metrics(
        rows, "rows", F.sum("size"), count("*")
    )
    total_size = total_size or 0
    linked = rows.filter("degree IS NOT NULL")
    unlinked = rows.filter("degree IS NULL")

    nodes = linked.groupBy("node", "degree").agg(
        F.sum("size").alias("size"), F.min("order").alias("order")
    )
    labels, loads = _assign_balanced_shards(nodes, [0] * shards)
    labels, loads = _propagate_labels(
        labels, edges, loads, (1 + slack) * total_size / shards, most_passes
    )

    # Assign small documents last to even out any imbalance left by the large ones.
    is_large = col("size") * row_count > total_size
    large_docs, loads = _assign_balanced_shards(unlinked.filter(is_large), loads)
    small_docs, loads = _assign_balanced_shards(unlinked.filter(~is_large), loads)
    assigned = union_all(
        [
            lookup(linked, labels.select("node", "shard"), ["node"], "inner"),
            large_docs,
            small_docs,
        ]
    )

    # Each shard was filled from one hash range, so rehash to spread its rows across all prefix-sum buckets.
    numbered, _ = _with_prefix_sum(
        assigned.withColumn("order", xxhash64("order")), lit(1), col("shard"), shards
    )
    doc_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("shard", "slot")
    ]
    return numbered.select(*doc_cols, "shard", col("before").alias("slot"))


def admit_moves(
    buckets: list[tuple[int, int, int, int]], loads: list[int], capacity: float
) -> tuple[list, list[int]]:
    """Return one iteration's quotas (each shard's minimum admitted ``rank``, or None) and the resulting loads.

    A bucket is (rank, source, target, size). All buckets start out admitted so that full shards can swap nodes.
    Overloaded shards then reject their lowest-ranked buckets until they fit or have none left to reject.
    No shard ends above both ``capacity`` and its previous load.
    """
    loads, admitted = list(loads), [[] for _ in loads]
    for rank, source, target, size in sorted(buckets, reverse=True):
        admitted[target].append((rank, source, size))
        loads[source] -= size
        loads[target] += size
    pending_shards = set(range(len(loads)))
    while pending_shards:
        target = pending_shards.pop()
        while admitted[target] and loads[target] > capacity:
            _, source, size = admitted[target].pop()
            loads[source] += size
            loads[target] -= size
            pending_shards.add(source)
    return [incoming[-1][0] if incoming else None for incoming in admitted], loads


def _propagate_labels(
    labels: DataFrame,
    edges: DataFrame,
    loads: list[int],
    capacity: float,
    most_passes: int,
) -> tuple[DataFrame, list[int]]:
    """Move nodes until no move has a positive gain, or the quotas admit none under either precedence order."""
    hot_keys = HotKeys(edges, ["neighbour"])
    stalled = False
    direction = 1
    for iteration in range(most_passes):
        tiebreaker = xxhash64("node", lit(iteration)).alias("lot")
        precedence = struct((direction * col("degree")).alias("degree"), tiebreaker)
        proposed = _propose_moves(labels, edges, hot_keys).withColumn(
            "precedence", precedence
        )
        proposed, (num_proposed,) = materialize_with_metrics(
            proposed, "wishes", count("*")
        )
        if not num_proposed:
            break
        moves = materialize(
            _drop_conflicting_moves(proposed, edges, hot_keys).withColumn(
                "rank", _rank(len(loads))
            ),
            "moves",
        )
        buckets = moves.groupBy("rank", "source", "target").agg(F.sum("size")).collect()
        min_ranks, loads = admit_moves(list(map(tuple, buckets)), loads, capacity)
        if all(rank is None for rank in min_ranks):
            if stalled:
                break
            stalled, direction = True, -direction
            continue
        admitted = moves.filter(
            col("rank") >= get(array_literal(min_ranks, "array<bigint>"), "target")
        )
        moved = labels.join(admitted.select("node", "target"), "node", "left")
        labels = materialize(
            moved.withColumn("shard", coalesce("target", "shard")).drop("target"),
            "labels",
        )
        stalled = False
    return labels, loads


def _propose_moves(labels: DataFrame, edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return nodes with more neighbours in a ``target`` shard than in their ``source``; ``gain`` is the difference."""
    neighbours = lookup(
        edges,
        labels.select(col("node").alias("neighbour"), "shard"),
        ["neighbour"],
        "inner",
        hot_keys,
    )
    votes = neighbours.groupBy("node", col("shard").alias("target")).count()
    best = F.max(struct("count", F.hash("node", "target").alias("lot"), "target"))
    source_votes = zeroifnull(F.max(when(col("target") == col("shard"), col("count"))))
    return (
        votes.join(labels, "node")
        .groupBy("node", "size", "degree", "shard")
        .agg(best.target.alias("target"), (best["count"] - source_votes).alias("gain"))
        .filter("gain > 0")
        .withColumnRenamed("shard", "source")
    )


def _drop_conflicting_moves(
    proposed: DataFrame, edges: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Drop a move if a higher-precedence neighbour is leaving its target shard, to prevent endless swapping."""
    outgoing = proposed.select(
        col("node").alias("neighbour"), col("source").alias("target"), "precedence"
    )
    conflicts = lookup(edges, outgoing, ["neighbour"], "inner", hot_keys).groupBy(
        "node", "target"
    )
    joined = proposed.join(
        conflicts.agg(F.max("precedence").alias("rival")), ["node", "target"], "left"
    )
    return joined.filter("rival IS NULL OR rival < precedence").select(
        "node", "size", "source", "target", "gain"
    )


def _rank(shards: int) -> Column:
    """Rank the moves into a shard by links gained per byte, rounded down to a power of two, then by hash bucket."""
    num_buckets = max(_MOVE_BUCKETS // shards**2, 1)
    score = floor(log2(col("gain") / greatest("size", lit(1))))
    return (
        score * num_buckets + pmod(F.hash("node"), lit(num_buckets))
    ) * shards + col("source")


def _assign_balanced_shards(
    df: DataFrame, loads: list[int]
) -> tuple[DataFrame, list[int]]:
    """Assign each row a ``shard`` by water-filling the least-loaded shards. Return the rows and the new loads."""
    with_offsets, total_size = _with_prefix_sum(df, col("size"), lit(0), 1)
    target_load = min(
        (total_size + load_sum) / n
        for n, load_sum in enumerate(accumulate(sorted(loads)), start=1)
    )
    boundaries = list(accumulate(max(target_load - load, 0.0) for load in loads))
    midpoint = col("before") + col("size") / 2
    shard = F.size(
        F.filter(
            array_literal(boundaries[:-1], "array<double>"),
            lambda boundary: boundary <= midpoint,
        )
    )
    assigned = materialize(
        with_offsets.withColumn("shard", shard).drop("before"), "placed"
    )
    added_loads = dict(assigned.groupBy("shard").agg(F.sum("size")).collect())
    return assigned, [
        load + added_loads.get(shard, 0) for shard, load in enumerate(loads)
    ]


def _with_prefix_sum(
    df: DataFrame, weight: Column, group: Column, num_groups: int
) -> tuple[DataFrame, int]:
    """Add ``before``, each group's exclusive prefix sum of ``weight`` by hashed ``order``; also return the total.

    The hash range is split into buckets that are summed in parallel, so no task processes a whole group.
    """
    num_buckets = max(
        4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // num_groups,
        1,
    )
    bucket = shiftright((shiftright("order", 32) + (1 << 31)) * num_buckets, 32)
    bucketed = df.withColumn("stretch", (group * num_buckets + bucket).cast("int"))
    bucket_sums = dict(bucketed.groupBy("stretch").agg(F.sum(weight)).collect())
    offsets = [
        offset
        for first_bucket in range(0, num_groups * num_buckets, num_buckets)
        for offset in accumulate(
            (bucket_sums.get(first_bucket + i, 0) for i in range(num_buckets - 1)),
            initial=0,
        )
    ]
    window = (
        Window.partitionBy("stretch")
        .orderBy("order")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sum = get(array_literal(offsets, "array<bigint>"), "stretch") + zeroifnull(
        F.sum(weight).over(window)
    )
    return bucketed.withColumn("before", prefix_sum).drop("stretch"), sum(
        bucket_sums.values()
    )
