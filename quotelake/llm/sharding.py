"""Assign documents to equal-sized shards, co-locating linked ones with balanced label propagation.

See Ugander and Backstrom, "Balanced label propagation for partitioning massive graphs" (WSDM 2013).
Only DataFrame functions are used, and no task sorts a whole shard or a whole group.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.frames import (
    Workspace,
    with_row_index,
    pack_columns,
    salted_join,
    salt_hot_keys,
    get_shuffle_partitions,
    exclusive_prefix_sum,
)

_ROWS_PER_PART = 1_000_000


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    group: Column | None = None,
    links: DataFrame | None = None,
    max_steps: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based `shard` ID and a `slot`, the row's consecutive zero-based index in that shard.

    Shard sizes differ by at most one row. Rows with the same `group` (`text` by default) are linked
    to the group's first row. `links` is an optional two-column DataFrame of additional `doc_id` pairs.

    Rows start in a seeded random shard. In each iteration, a linked row proposes a move to the shard
    with the most of its neighbours. Moves are accepted in descending order of gain, subject to quotas
    that keep shards within capacity. Iteration stops when no row moves, or after `max_steps`.
    Unlinked rows then fill the remaining capacity.

    A group larger than a shard fills one and overflows into others. Null groups (or texts) create no
    links, and links to null or unknown IDs are ignored. Duplicate rows and rows with a null ID each
    get their own slot. All columns are shuffled, so drop unneeded ones first.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    spark = docs.sparkSession
    group_hash = F.unhex(
        F.sha2((F.col("text") if group is None else group).cast("string"), 256)
    )
    with Workspace(spark, "sharding") as workspace:
        rows = workspace.keep(
            docs.select(
                pack_columns(docs, "shard", "slot"), "doc_id", group_hash.alias("group")
            )
        )
        hashed = rows.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "group"))
        hashed, total_rows = salt_hot_keys(hashed, F.lit(1), _ROWS_PER_PART)
        num_partitions = max(
            get_shuffle_partitions(docs), math.ceil(total_rows / _ROWS_PER_PART)
        )
        nodes = workspace.keep(
            with_row_index(
                hashed,
                [],
                F.pmod("draw", F.lit(num_partitions)),
                ["draw", "doc_id"],
                "node",
            )
        )
        partition_id = F.expr(f"node DIV {total_rows // num_partitions + 1}")

        edges = workspace.keep(_build_edges(nodes, links))
        labels = workspace.keep(
            edges.selectExpr(
                "node", f"CAST(node % {num_shards} AS int) AS shard"
            ).distinct()
        )
        for step in range(max_steps):
            proposals = workspace.keep(_propose_moves(edges, labels))
            moves = _select_next_moves(
                proposals,
                _compute_free_capacity(labels, total_rows, num_shards),
                partition_id,
                step,
                workspace,
            )
            if moves is None:
                break
            labels_with_moves = labels.join(moves, "node", "left")
            labels = workspace.keep(
                labels_with_moves.selectExpr("node", "coalesce(target, shard) AS shard")
            )

        unlinked = workspace.keep(
            nodes.select("node").join(labels, "node", "left_anti")
        )
        assignments = workspace.keep(
            labels.union(
                _assign_unlinked_rows(
                    unlinked, labels, total_rows, num_shards, partition_id
                )
            )
        )
        indexed = nodes.join(
            with_row_index(assignments, ["shard"], partition_id, ["node"], "slot"),
            "node",
        )
        return Workspace(spark, "shards").keep(indexed.select("row.*", "shard", "slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with each shard's files in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _build_edges(nodes: DataFrame, links: DataFrame | None) -> DataFrame:
    """Build a bidirectional edge list. Each group is a star graph, so it has fewer links than members."""
    grouped = nodes.filter("group IS NOT NULL").select("node", "group")
    hubs = grouped.groupBy("group").agg(
        F.min("node").alias("other"), F.count("*").alias("members")
    )
    pairs = salted_join(grouped, hubs.filter("members > 1"), ["group"], "node").select(
        "node", "other"
    )
    if links is not None:
        doc_to_node = nodes.groupBy("doc_id").agg(F.min("node"))
        explicit_links = salted_join(
            links.toDF("a", "b").distinct(), doc_to_node.toDF("a", "node"), ["a"], "b"
        )
        pairs = pairs.union(
            salted_join(
                explicit_links, doc_to_node.toDF("b", "other"), ["b"], "a"
            ).select("node", "other")
        )
    return pairs.filter("node != other").selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )


def _propose_moves(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the nodes that would `gain` neighbours by moving to a `target` shard.

    `follows_lesser` is true if the target shard contains a neighbour with a lower node ID.
    """
    neighbours = salted_join(edges, labels.toDF("other", "target"), ["other"], "node")
    votes = neighbours.groupBy("node", "target").agg(
        F.count("*").alias("votes"), F.min("other").alias("least")
    )
    best_targets = (
        votes.join(labels, "node")
        .groupBy("node", "shard")
        .agg(
            F.expr("max(struct(votes, -least, least, target)) AS best"),
            F.expr("sum(if(target = shard, votes, 0)) AS at_home"),
        )
    )
    return best_targets.filter("best.votes > at_home").selectExpr(
        "node",
        "shard",
        "best.target",
        "best.votes - at_home AS gain",
        "best.least < node AS follows_lesser",
    )


def _compute_free_capacity(
    labels: DataFrame, total_rows: int, num_shards: int
) -> DataFrame:
    """Return each shard's capacity minus the linked rows assigned to it."""
    capacity = F.lit(total_rows // num_shards) + (
        F.col("shard") < total_rows % num_shards
    ).cast("long")
    shard_counts = labels.groupBy("shard").count()
    return shard_counts.select(
        F.col("shard").alias("target"), (capacity - F.col("count")).alias("seats")
    )


def _select_next_moves(
    proposals: DataFrame,
    free_capacity: DataFrame,
    partition_id: Column,
    step: int,
    workspace: Workspace,
) -> DataFrame | None:
    """Return the moves to apply in this iteration, or None if no move is possible.

    Moves towards lower and higher node IDs alternate, because two neighbours moving to each other's
    shard in the same iteration would only swap places.
    """
    directions = proposals.agg(F.collect_set("follows_lesser")).first()[0]
    for direction in sorted(directions, reverse=step % 2 == 0):
        moves = workspace.keep(
            _apply_move_quotas(
                proposals.filter(F.col("follows_lesser") == direction),
                free_capacity,
                partition_id,
            )
        )
        if not moves.isEmpty():
            return moves
    return None


def _apply_move_quotas(
    proposals: DataFrame, free_capacity: DataFrame, partition_id: Column
) -> DataFrame:
    """Accept one-for-one swaps between shards, then other moves up to each target's free capacity.

    Quotas are computed from proposal counts per (shard, target, gain), split across partitions, and
    only then applied to individual rows.
    """
    route_keys = ["shard", "target"]
    proposal_keys = ["shard", "target", "gain"]
    proposals = proposals.withColumn("part", partition_id)
    partition_keys = [*proposal_keys, "part"]
    shard_pair_window = Window.partitionBy(
        F.least(*route_keys), F.greatest(*route_keys)
    )
    to_higher, to_lower = (
        F.sum(F.expr(f"if(shard {op} target, count, 0)")).over(shard_pair_window)
        for op in "<>"
    )
    demand = (
        proposals.groupBy(*proposal_keys)
        .count()
        .withColumn("trades", F.least(to_higher, to_lower))
    )

    def allocate_quota(
        quota_col: str, requested: Column, group_keys: list[str]
    ) -> Column:
        remaining = F.col(quota_col) - exclusive_prefix_sum(
            requested, group_keys, [F.desc("gain"), "shard"]
        )
        return F.greatest(F.least(remaining, requested), F.lit(0))

    demand = demand.withColumn(
        "traded", allocate_quota("trades", F.col("count"), route_keys)
    ).join(free_capacity, "target")
    allowed = (
        F.col("traded") + allocate_quota("seats", F.expr("count - traded"), ["target"])
    ).alias("allowed")
    partition_counts = (
        proposals.groupBy(*partition_keys)
        .count()
        .join(demand.select(*proposal_keys, allowed), proposal_keys)
    )
    quotas = partition_counts.select(
        *partition_keys,
        (
            F.col("allowed") - exclusive_prefix_sum("count", proposal_keys, ["part"])
        ).alias("quota"),
    )
    row_number = F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy("node")
    )
    ranked = proposals.join(quotas.filter("quota > 0"), partition_keys).withColumn(
        "turn", row_number
    )
    return ranked.filter("turn <= quota").select("node", "target")


def _assign_unlinked_rows(
    unlinked: DataFrame,
    labels: DataFrame,
    total_rows: int,
    num_shards: int,
    partition_id: Column,
) -> DataFrame:
    shard_counts = dict(labels.groupBy("shard").count().collect())
    free_capacity = (
        total_rows // num_shards
        + (shard < total_rows % num_shards)
        - shard_counts.get(shard, 0)
        for shard in range(num_shards)
    )
    full_shards = F.filter(
        F.lit(list(accumulate(free_capacity))), lambda end: end <= F.col("turn")
    )
    return with_row_index(unlinked, [], partition_id, ["node"], "turn").select(
        "node", F.size(full_shards).alias("shard")
    )
