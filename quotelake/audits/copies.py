"""Detect stocks with duplicate price histories, caused by ticker aliases or misattributed data.

Duplicate groups can be very large, so stock pairs are never materialized. Stocks with the same shared
bars are deduplicated into one *profile*, and profiles are packed into fixed-size blocks. Each pair of
blocks with a bar in common is compared with one matrix product, which yields only a link count and
one spanning edge per profile.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.components import connected_components
from quotelake.operators.matrices import to_dense_matrix, flatten_lists
from quotelake.operators.sequences import with_position
from quotelake.operators.skew import join_lookup
from quotelake.schemas import BAR
from quotelake.sources.scratch import Scratch

_DATED_BAR = ["price_date", *BAR]
_BARS_PER_PRODUCT = 2048


def find_duplicate_groups(
    prices: DataFrame, min_days: int = 20, block_size: int = 1024
) -> DataFrame:
    """Group stocks that are linked by at least `min_days` identical bars with positive volume.

    `group_id` is the lowest stock id in the connected component, `group_size` is the number of stocks
    in it, and `direct_links` is the number of stocks directly linked to this one.
    """
    scratch = Scratch(prices.sparkSession, "copies")
    stock_bars = scratch.keep(_find_shared_bars_per_stock(prices, min_days, scratch))
    profiles = stock_bars.groupBy("digest").agg(
        F.expr("min(stock_id) AS profile"),
        F.expr("count(*) AS stocks"),
        F.expr("min(anchor) AS anchor"),
    )
    # Profiles that share bars usually share an anchor, so sorting by it co-locates them in a block.
    profiles = scratch.keep(
        with_position(profiles, ["anchor", "profile"]).selectExpr(
            "digest",
            "profile",
            "stocks",
            f"(position - 1) DIV {int(block_size)} AS block",
        )
    )
    links = scratch.keep(
        _build_links_per_tile(
            _build_holder_sets(stock_bars, profiles, scratch), min_days
        )
    )

    link_counts = links.groupBy("profile").agg(
        F.expr("sum(linked_stocks) - 1 AS direct_links")
    )
    components = connected_components(links.select("profile", "root")).toDF(
        "profile", "component"
    )
    grouped_profiles = scratch.keep(
        profiles.join(link_counts.filter("direct_links > 0"), "profile")
        .join(components, "profile", "left")
        .withColumn("group_id", F.coalesce("component", "profile"))
    )
    group_sizes = grouped_profiles.groupBy("group_id").agg(
        F.expr("sum(stocks) AS group_size")
    )
    profiles_with_sizes = join_lookup(grouped_profiles, group_sizes, ["group_id"])
    return join_lookup(
        stock_bars.select("stock_id", "digest"), profiles_with_sizes, ["digest"]
    ).select("stock_id", "group_id", "group_size", "direct_links")


def _find_shared_bars_per_stock(
    prices: DataFrame, min_days: int, scratch: Scratch
) -> DataFrame:
    """Find stocks sharing at least `min_days` bars with others. Assumes at most one bar per stock and day."""
    traded_bars = prices.filter("volume > 0")
    shared_bars = scratch.keep(
        traded_bars.groupBy(*_DATED_BAR)
        .agg(F.expr("count(*) AS holders"), F.expr("min(stock_id) AS anchor"))
        .filter("holders > 1")
    )
    return (
        join_lookup(traded_bars, shared_bars, _DATED_BAR)
        .groupBy("stock_id")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct({', '.join(_DATED_BAR)}))) AS bars"
            ),
            F.expr("min(anchor) AS anchor"),
        )
        .filter(f"size(bars) >= {int(min_days)}")
        .selectExpr("*", "unhex(sha2(CAST(bars AS STRING), 256)) AS digest")
    )


def _build_holder_sets(
    stock_bars: DataFrame, profiles: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each distinct set of profiles sharing a bar (`holder_set`), by block, with its `days` count.

    Duplicate histories share hundreds of bars that all produce the same links, so sets are deduplicated.
    """
    holders_by_block = scratch.keep(
        profiles.join(stock_bars.selectExpr("stock_id AS profile", "bars"), "profile")
        .selectExpr(
            "explode(bars) AS bar", "block", "struct(profile, stocks) AS holder"
        )
        .groupBy("bar", "block")
        .agg(F.expr("sort_array(collect_list(holder)) AS holders"))
    )
    digest = "struct(bit_xor(xxhash64(1, holders)) AS a, bit_xor(xxhash64(2, holders)) AS b) AS holder_set"
    bars_by_set = (
        holders_by_block.groupBy("bar").agg(F.expr(digest)).groupBy("holder_set")
    )
    representative_bars = bars_by_set.agg(
        F.expr("min(bar) AS bar"), F.expr("count(*) AS days")
    )
    return scratch.keep(holders_by_block.join(representative_bars, "bar").drop("bar"))


def _build_links_per_tile(holder_sets: DataFrame, min_days: int) -> DataFrame:
    """Return each profile's linked stock count (including its own stocks) and root per block pair."""
    left, right = (
        holder_sets.selectExpr(
            "holder_set",
            "days",
            f"block AS {side}_block",
            f"holders.profile AS {side}_profiles",
            f"holders.stocks AS {side}_stocks",
        )
        for side in ("left", "right")
    )
    tiles = left.join(right, ["holder_set", "days"]).filter("left_block <= right_block")

    def compute_links(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, min_days)

    return (
        tiles.groupBy(*tiles.drop("holder_set", "days").columns)
        .agg(F.expr("sum(days) AS days"))
        .groupBy("left_block", "right_block")
        .applyInArrow(
            compute_links, "profile bigint, linked_stocks bigint, root bigint"
        )
    )


def _link_tile(tile: pa.Table, min_days: int) -> pa.Table:
    """Compute a tile's links. Each input row lists left and right profiles that share `days` bars."""
    left, left_idx = np.unique(flatten_lists(tile["left_profiles"]), return_index=True)
    right, right_idx = np.unique(
        flatten_lists(tile["right_profiles"]), return_index=True
    )
    shared_days = np.zeros((len(left), len(right)))
    for batch in tile.to_batches(_BARS_PER_PRODUCT):
        weighted_left = to_dense_matrix(batch["left_profiles"], left).T * np.asarray(
            batch["days"]
        )
        shared_days += weighted_left @ to_dense_matrix(batch["right_profiles"], right)
    adjacency = shared_days >= min_days

    left_roots, right_roots = _min_connected_profiles(adjacency, left, right)
    side_results = [
        (left, adjacency @ flatten_lists(tile["right_stocks"])[right_idx], left_roots)
    ]
    if tile["left_block"][0] != tile["right_block"][0]:
        side_results.append(
            (
                right,
                flatten_lists(tile["left_stocks"])[left_idx] @ adjacency,
                right_roots,
            )
        )
    columns = [np.concatenate(parts) for parts in zip(*side_results)]
    return pa.table(columns, names=["profile", "linked_stocks", "root"])


def _min_connected_profiles(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of `adjacency` with the lowest profile id in its connected component."""
    left_roots = left.copy()
    right_roots = right.copy()
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        row_mask = np.zeros(len(left), dtype=bool)
        col_mask = np.zeros(len(right), dtype=bool)
        frontier = np.arange(len(left)) == unvisited.argmax()
        while frontier.any():
            reached_cols = adjacency[frontier].any(axis=0) & ~col_mask
            row_mask |= frontier
            col_mask |= reached_cols
            frontier = adjacency[:, reached_cols].any(axis=1) & ~row_mask
        left_roots[row_mask] = right_roots[col_mask] = min(
            left[row_mask].min(), right[col_mask].min()
        )
        unvisited &= ~row_mask
    return left_roots, right_roots
