"""DataFrame helpers that keep partitions balanced under key skew."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from quotelake.sources.scratch import Scratch

BROADCAST_BYTES_CONF = "spark.quotelake.llm.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

# The hot-key threshold scales with table size, so the set of hot keys can always be broadcast.
MAX_HOT_KEYS = 1_000_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace(Scratch):
    """Scratch space that cleans up shuffle files after each write, since they are never read again."""

    def keep(self, df: DataFrame) -> DataFrame:
        previous_value = self.spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self.spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return super().keep(df)
        finally:
            self.spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def pack_columns(df: DataFrame, *exclude: str) -> Column:
    """Pack all columns except `exclude` into a `row` struct to avoid collisions with temporary columns."""
    excluded_names = {name.lower() for name in exclude}
    quoted_names = [
        f"`{name.replace('`', '``')}`"
        for name in df.columns
        if name.lower() not in excluded_names
    ]
    return F.struct(*quoted_names).alias("row")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def is_bottom_k_candidate(hash_col: Column, k: int, total: Column | int) -> Column:
    """Return a filter that retains the `k` smallest of `total` 64-bit hashes with high probability.

    Applying it first leaves few rows to rank, regardless of the number of partitions.
    """
    return (hash_col / 2.0**64 + 0.5) * total <= 2 * k + 20


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def group_round_robin(df: DataFrame, id_col: str, n_groups: int) -> GroupedData:
    """Group by an id below `n_groups`. Unlike hash partitioning, this spreads groups evenly across tasks."""
    n_partitions = max(
        get_shuffle_partitions(df), df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartitionById(min(n_partitions, n_groups), id_col).groupBy(id_col)


def salt_hot_keys(
    df: DataFrame, weight: Column, threshold: int
) -> tuple[DataFrame, int]:
    """Salt duplicate `draw` keys whose weight exceeds `threshold`; return the rows and their total weight.

    A content hash cannot separate duplicate rows, so each row of a hot key is rehashed by position.
    The new keys are materialized so that they stay stable across task retries.
    """
    key_stats = df.groupBy("draw").agg(
        F.sum(weight).alias("weight"), F.count("*").alias("copies")
    )
    total_weight, max_weight = (
        key_stats.selectExpr("sum(weight)", "max(if(copies > 1, weight, 0))")
        .fillna(0)
        .first()
    )
    threshold = max(threshold, total_weight // MAX_HOT_KEYS)
    if max_weight <= threshold:
        return df, total_weight
    workspace = Workspace(df.sparkSession, "piles")
    hot_keys = F.broadcast(
        workspace.keep(
            key_stats.filter(f"copies > 1 AND weight > {threshold}").select("draw")
        )
    )
    skewed_df = df.join(hot_keys, "draw", "left_semi")
    salted_df = workspace.keep(
        skewed_df.withColumn("draw", F.xxhash64(F.monotonically_increasing_id()))
    )
    return df.join(hot_keys, "draw", "left_anti").unionByName(salted_df), total_weight


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting on `salt_by` to spread each join key across partitions.

    Lookup rows are replicated only for the salts present for their key, so rare keys need just one copy.
    """
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(df)))
    )
    replicated_df = (
        salted_df.select(*key, "_salt").distinct().join(lookup_df, list(key))
    )
    return salted_df.join(replicated_df, [*key, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join a materialized lookup table: broadcast it if its measured size allows, otherwise salt the join."""
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES))
    )
    lookup_bytes = (
        lookup_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if lookup_bytes <= threshold:
        return df.join(F.broadcast(lookup_df), list(key), how)
    return salted_join(df, lookup_df, key, salt_by, how)


def exclusive_prefix_sum(
    value_col: Column | str, key: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Return the running total of `value_col` per key, excluding the current row."""
    window = (
        Window.partitionBy(*key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value_col).over(window), F.lit(0))


def with_row_index(
    df: DataFrame,
    key: Sequence[str],
    bucket: Column,
    order_by: Sequence[str],
    name: str,
) -> DataFrame:
    """Add a zero-based row index per key, ordered by `bucket` then `order_by`. Buckets are sorted separately."""
    bucketed_df = df.withColumn("_part", bucket)
    sizes = bucketed_df.groupBy(*key, "_part").count()
    offsets = sizes.select(
        *key, "_part", exclusive_prefix_sum("count", key, ["_part"]).alias("_offset")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*key, "_part").orderBy(*order_by)
    )
    indexed_df = bucketed_df.join(offsets, [*key, "_part"]).withColumn(
        name, F.col("_offset") + row_number - 1
    )
    return indexed_df.drop("_part", "_offset")
