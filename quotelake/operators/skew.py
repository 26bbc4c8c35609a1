"""Hot key detection and skew-aware joins."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.sources.scratch import materialize

MAX_GROUP_ROWS_SETTING = "spark.quotelake.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 500_000

# Upper bound on the number of hot keys and of tasks needed for them. The group size threshold scales
# with the table to enforce it, so a table with one row per hot key or task can always be broadcast.
MAX_HOT_KEYS = 100_000


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, and the number of tasks needed to process their rows."""

    keys: DataFrame
    tasks: int

    def only(self, df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(self.keys), self.keys.columns, "left_semi")

    def without(self, df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(self.keys), self.keys.columns, "left_anti")


def find_hot_keys(
    df: DataFrame,
    key: Sequence[str],
    total: int | None = None,
    counts: DataFrame | None = None,
) -> HotKeys | None:
    """Return the keys whose row count exceeds the group size threshold, or None if there are none.

    `total` is the total row count, and `counts` holds the `count` per key. Passing either saves a scan.
    """
    if total is None:
        total = df.count()
    max_group_rows = df.sparkSession.conf.get(
        MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)
    )
    threshold = max(int(max_group_rows), math.ceil(total / MAX_HOT_KEYS))
    if total <= threshold:
        return None
    if counts is None:
        counts = df.groupBy(*key).count()
    hot_key_counts = materialize(counts.filter(f"count > {threshold}"))
    num_hot_rows = hot_key_counts.agg(F.sum("count")).first()[0]
    return (
        HotKeys(hot_key_counts.select(*key), math.ceil(num_hot_rows / threshold))
        if num_hot_rows
        else None
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    total: int | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join `df` to a lookup table of any size with at most one small row per key.

    Only the lookup rows for hot keys are broadcast, which avoids shuffling the skewed rows. See
    `find_hot_keys` for `total` and `counts`.
    """
    hot_keys = find_hot_keys(df, key, total, counts)
    if hot_keys is None:
        return df.join(lookup, list(key), how)
    regular_rows = hot_keys.without(df).join(lookup, list(key), how)
    return regular_rows.unionByName(
        hot_keys.only(df).join(F.broadcast(hot_keys.only(lookup)), list(key), how)
    )
