"""Exact Jaccard similarity self-join of documents on word shingles, using a token-group matrix.

1. Count shingle frequencies (`census`). Shingles unique to one document cannot be shared and are
   omitted from the matrix. Documents with too many unique shingles cannot match and are pruned.
2. Partition the remaining documents into bounded groups of similar documents, each stored with the
   union of its shingles (`token_groups`).
3. Apply prefix filtering: matching documents share one of their few rarest shingles, their *probes*,
   so a document is compared only with groups that contain one of its probes.
4. Use the document's overlap with a group's union as an upper bound on its similarity to any member.
   Only groups that pass this filter are verified exactly.

Shingles are compared as 64-bit hashes.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm import census, token_groups
from quotelake.llm.arrays import lengths_to_offsets
from quotelake.llm.frames import Workspace, pack_columns, salted_join
from quotelake.llm.shingles import shingle_sets
from quotelake.operators.components import connected_components
from quotelake.operators.ranking import top_per_key

_SHINGLE_SET_SCHEMA = """node long, doc_id long, text_hash long, n_shingles long,
           n_probes long, family long, content binary, tokens binary"""


def cluster_near_duplicates(
    docs: DataFrame,
    threshold_pct: int = 80,
    shingle_size: int = 5,
    *,
    block_bytes: int = census.BLOCK_BYTES
) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least `threshold_pct` percent.

    Text is split on ASCII whitespace, with ASCII letters lowercased. Each document is represented by
    its distinct shingles of `shingle_size` words, or a single shingle if it has fewer words. Null or
    blank text has an empty shingle set and matches nothing.

    Returns one row per input row, with `doc_id`, `text_hash` (to distinguish rows sharing an id),
    `n_shingles`, `component_id` (the minimum id in the cluster) and `is_first` (true for one row with
    that id). Duplicate rows are treated as separate documents. Null ids sort last.

    Groups are first compared with one leader per probe, and then with other groups only if not yet
    connected. This keeps the cost of a large duplicate cluster linear rather than quadratic in its size.
    """
    spark = docs.sparkSession
    with Workspace(spark, "jaccard") as workspace:
        sets_df = workspace.keep(
            _build_shingle_sets(docs, threshold_pct, shingle_size, block_bytes)
        )
        groups = workspace.keep(_group_sets(sets_df))
        probes = _explode_probes(groups)

        def find_edges(tiles: DataFrame) -> DataFrame:
            return workspace.keep(
                _compare_tiles(
                    tiles,
                    token_groups.spanning_links,
                    threshold_pct,
                    "node long, other long",
                )
            )

        leader_pairs = workspace.keep(_pairs_with_leaders(probes))
        components = connected_components(
            find_edges(
                _build_self_tiles(groups).union(_build_pair_tiles(leader_pairs, groups))
            )
        )
        labelled_df = workspace.keep(_label_probes(groups, components))
        pending_pairs = workspace.keep(
            _find_unconnected_pairs(labelled_df).join(
                leader_pairs, ["group", "other"], "left_anti"
            )
        )
        if not pending_pairs.isEmpty():
            components = connected_components(
                components.union(find_edges(_build_pair_tiles(pending_pairs, groups)))
            )
        return Workspace(spark, "classes").keep(
            _assign_clusters(sets_df, components, workspace)
        )


def drop_near_duplicates(
    docs: DataFrame, threshold_pct: int = 80, shingle_size: int = 5
) -> DataFrame:
    """Keep one row, the one with the minimum id, per `cluster_near_duplicates` cluster, with all columns."""

    def build_dedup_key(text_hash: Column) -> Column:
        return F.concat_ws(":", "doc_id", text_hash).alias("identity")

    representatives = (
        cluster_near_duplicates(docs, threshold_pct, shingle_size)
        .filter("is_first")
        .select(build_dedup_key(F.col("text_hash")))
    )
    keyed_df = docs.select(pack_columns(docs), build_dedup_key(F.xxhash64("text")))
    tiebreaker = F.col("row").dropFields("text").cast("string")
    deduplicated_df = top_per_key(keyed_df, ["identity"], [tiebreaker], 1)
    return deduplicated_df.join(representatives, "identity", "left_semi").select(
        "row.*"
    )


def find_similar_pairs(
    docs: DataFrame, threshold_pct: int = 80, shingle_size: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs, collapsing documents with identical shingle sets into one representative.

    Similarity is defined as in `cluster_near_duplicates`. Returns the pairs (`doc_id`, `other_id`,
    `similarity`; smaller id first) and the membership table (`doc_id`, `representative_id`; one row
    per input row).
    """
    workspace = Workspace(docs.sparkSession, "pairs")
    sets_df = workspace.keep(
        _build_shingle_sets(docs, threshold_pct, shingle_size, census.BLOCK_BYTES)
    )
    order_by = [F.asc_nulls_last("doc_id"), "node"]
    distinct_sets = workspace.keep(
        top_per_key(sets_df.filter("n_probes > 0"), ["content"], order_by, 1)
    )
    representatives = distinct_sets.select("content", F.col("doc_id").alias("first_id"))
    members = salted_join(
        sets_df.select("node", "doc_id", "content"),
        representatives,
        ["content"],
        "node",
        "left",
    )

    groups = workspace.keep(_group_sets(distinct_sets))
    probes = _explode_probes(groups)
    pairs = workspace.keep(
        _deduplicate_pairs(
            salted_join(probes, probes.toDF("token", "other"), ["token"], "group")
        )
    )
    tiles = _build_self_tiles(groups).union(_build_pair_tiles(pairs, groups))
    edges = workspace.keep(
        _compare_tiles(
            tiles,
            token_groups.all_links,
            threshold_pct,
            "node long, other long, similarity double",
        )
    )
    edges = salted_join(
        edges, distinct_sets.selectExpr("node", "doc_id AS a"), ["node"], "other"
    )
    edges = salted_join(
        edges,
        distinct_sets.selectExpr("node AS other", "doc_id AS b"),
        ["other"],
        "node",
    )
    return (
        edges.selectExpr(
            "least(a, b) AS doc_id",
            "if(a = least(a, b), b, a) AS other_id",
            "similarity",
        ),
        members.selectExpr("doc_id", "coalesce(first_id, doc_id) AS representative_id"),
    )


def _build_shingle_sets(
    docs: DataFrame, threshold_pct: int, shingle_size: int, block_bytes: int
) -> DataFrame:
    """Return one row per document. Match candidates include their shared shingles, rarest first."""
    if not 0 < threshold_pct <= 100 or shingle_size < 1:
        raise ValueError(
            "percent must lie between 1 and 100, and width must be positive."
        )
    df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")
    )
    blocks, n_blocks = census.partition_into_blocks(
        df.withColumn("text_hash", F.xxhash64("text")), block_bytes
    )

    def count_shingles(block: pa.Table) -> pa.Table:
        return census.BlockHashCounts(
            shingle_sets(block["text"], shingle_size)[0], n_blocks
        ).report(block["block"][0].as_py())

    def build_block_sets(block: pa.Table, responses: pa.Table) -> pa.Table:
        block = census.sort_block(block)
        shingles, offsets = shingle_sets(block["text"], shingle_size)
        levels = census.BlockHashCounts(shingles, n_blocks).levels(responses)
        return _describe_sets(
            block, shingles.view(np.int64), offsets, levels, threshold_pct
        )

    responses = census.aggregate_reports(
        blocks.applyInArrow(count_shingles, census.REPORT_SCHEMA), n_blocks
    )
    return blocks.cogroup(responses).applyInArrow(build_block_sets, _SHINGLE_SET_SCHEMA)


def _describe_sets(
    block: pa.Table,
    shingles: np.ndarray,
    offsets: np.ndarray,
    levels: np.ndarray,
    threshold_pct: int,
) -> pa.Table:
    sizes = np.diff(offsets)
    n_shared = np.diff(lengths_to_offsets(levels > 0)[offsets])
    min_overlap = np.maximum(-(-threshold_pct * sizes // 100), 1)
    n_probes = np.maximum(n_shared - min_overlap + 1, 0)
    grouping_keys, content_hashes, tokens = ([None] * len(block) for _ in range(3))
    for row in np.flatnonzero(n_probes):
        row_slice = slice(offsets[row], offsets[row + 1])
        rarest_first = np.argsort(levels[row_slice], kind="stable")[-n_shared[row] :]
        shared = shingles[row_slice][rarest_first]
        sorted_levels = levels[row_slice][rarest_first]
        # Use the smallest median-frequency shingle: it avoids edits and boilerplate, so near-duplicates share it.
        grouping_keys[row] = shared[
            np.searchsorted(sorted_levels, sorted_levels[len(sorted_levels) // 2])
        ]
        content_hashes[row], tokens[row] = (
            xxhash.xxh3_128_digest(shingles[row_slice]),
            shared.tobytes(),
        )
    return pa.table(
        {
            "node": block["block"][0].as_py() << 32 | np.arange(len(block)),
            "doc_id": block["doc_id"],
            "text_hash": block["text_hash"],
            "n_shingles": sizes,
            "n_probes": n_probes,
            "family": pa.array(grouping_keys, pa.int64()),
            "content": pa.array(content_hashes, pa.binary()),
            "tokens": pa.array(tokens, pa.binary()),
        }
    )


def _group_sets(sets_df: DataFrame) -> DataFrame:
    """Group similar sets. Range partitioning co-locates each `family`, but splits any too large for a task."""
    sort_cols = ["family", "n_shingles", "content", "node"]
    candidates = sets_df.filter("n_probes > 0").select(*sort_cols, "n_probes", "tokens")
    sorted_df = candidates.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    return sorted_df.mapInArrow(token_groups.form_groups, token_groups.GROUP_SCHEMA)


def _explode_probes(groups: DataFrame) -> DataFrame:
    return groups.select(F.explode("probes").alias("token"), "group")


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    canonical_pairs = pairs.selectExpr(
        "greatest(group, other) AS group", "least(group, other) AS other"
    )
    return canonical_pairs.filter("group != other").distinct()


def _pairs_with_leaders(probes: DataFrame) -> DataFrame:
    """Pair each group with the leader (minimum group id) of each of its probes."""
    leaders = probes.groupBy("token").agg(
        F.min("group").alias("other"), F.count("*").alias("groups")
    )
    return _deduplicate_pairs(
        salted_join(probes, leaders.filter("groups > 1"), ["token"], "group")
    )


def _label_probes(groups: DataFrame, components: DataFrame) -> DataFrame:
    """Return probes with a `label` that groups share only if all their members are in the same component."""
    members = groups.select("group", F.explode("nodes").alias("node")).join(
        components, "node", "left"
    )
    members = members.selectExpr("group", "coalesce(component, node) AS component")
    label = F.expr(
        "if(min(component) = max(component), min(component), -1 - group) AS label"
    )
    labelled_df = groups.join(members.groupBy("group").agg(label), "group")
    return labelled_df.select(F.explode("probes").alias("token"), "group", "label")


def _find_unconnected_pairs(probes: DataFrame) -> DataFrame:
    """Pair groups that share a probe but not a label, without self-joining a probe's most common label."""
    label_counts = probes.groupBy("token", "label").count().groupBy("token")
    dominant_labels = label_counts.agg(
        F.max(F.struct("count", "label"))["label"].alias("usual"),
        F.count("*").alias("labels"),
    )
    multi_label_df = salted_join(
        probes, dominant_labels.filter("labels > 1"), ["token"], "group"
    )
    minority_df = multi_label_df.filter("label != usual").selectExpr(
        "token", "group AS other", "label AS other_label"
    )
    return _deduplicate_pairs(
        salted_join(multi_label_df, minority_df, ["token"], "group").filter(
            "label != other_label"
        )
    )


def _group_struct(name: str) -> Column:
    return F.struct("nodes", "sizes", "tokens", "holds").alias(name)


def _build_self_tiles(groups: DataFrame) -> DataFrame:
    return groups.filter("size(nodes) > 1").select(
        _group_struct("queries"), _group_struct("target")
    )


def _build_pair_tiles(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Join each pair of group ids to the data for both groups."""
    queries = salted_join(
        pairs, groups.select("group", _group_struct("queries")), ["group"], "other"
    )
    targets = groups.select(F.col("group").alias("other"), _group_struct("target"))
    return salted_join(queries, targets, ["other"], "group").select("queries", "target")


def _compare_tiles(
    tiles: DataFrame, find_edges: Callable, threshold_pct: int, schema: str
) -> DataFrame:
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batched(zip(batch["queries"], batch["target"]), 32):
                results = [
                    find_edges(*map(token_groups.Group.read, tile), threshold_pct)
                    for tile in chunk
                ]
                yield pa.record_batch(
                    {
                        name: np.concatenate([result[name] for result in results])
                        for name in results[0]
                    }
                )

    return tiles.mapInArrow(compare, schema)


def _assign_clusters(
    sets_df: DataFrame, components: DataFrame, workspace: Workspace
) -> DataFrame:
    nodes = sets_df.select("node", "doc_id", "text_hash", "n_shingles")
    members = workspace.keep(nodes.join(components, "node", "left"))
    clustered_df = members.filter("component IS NOT NULL")
    representative = F.min(
        F.struct(F.isnull("doc_id"), "doc_id", "text_hash", "node")
    ).alias("first")
    clustered_df = salted_join(
        clustered_df,
        clustered_df.groupBy("component").agg(representative),
        ["component"],
        "node",
    )
    doc_cols = ["doc_id", "text_hash", "n_shingles"]
    singletons = members.filter("component IS NULL").selectExpr(
        *doc_cols, "doc_id AS component_id", "true AS is_first"
    )
    return singletons.union(
        clustered_df.selectExpr(*doc_cols, "first.doc_id", "first.node = node")
    )
