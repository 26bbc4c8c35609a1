"""Upserts and diffs between two tables that each have at most one row per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame


def join_old_and_new(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Full outer join on `key`, returning `old` and `new` structs with the old table's non-key columns."""
    non_key_cols = ", ".join(name for name in old.columns if name not in key)
    return old.selectExpr(*key, f"struct({non_key_cols}) AS old").join(
        new.selectExpr(*key, f"struct({non_key_cols}) AS new"), list(key), "full"
    )


def struct_fields_expr(struct_col: str, fields: Sequence[str]) -> str:
    """Return SQL for a struct of the selected fields, in which nulls compare equal and sort first."""
    return f"struct({', '.join(f'{struct_col}.{name}' for name in fields)})"


def compare(
    target: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    value_cols: Sequence[str],
    version_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the row each change would write, with its `merge_result` and `must_be_written` flag.

    Columns in `changes` overwrite the target's, even with nulls; other target columns are preserved.
    Each row is `inserted`, `updated` (any of `value_cols` differs) or `same` (no write needed).

    With `version_cols`, a change older than the target row is marked `untouched`, and a newer one
    is always written. This makes the result independent of the order in which batches are merged.
    """
    update_cols = [
        name for name in target.columns if name in changes.columns and name not in key
    ]
    preserved_cols = [name for name in target.columns if name not in changes.columns]
    joined = changes.selectExpr(*key, f"struct({', '.join(update_cols)}) AS new").join(
        target.selectExpr(
            *key, f"struct({', '.join(update_cols + preserved_cols)}) AS old"
        ),
        list(key),
        "left",
    )
    is_older = is_newer = "false"
    if version_cols:
        is_older, is_newer = (
            f"{struct_fields_expr('new', version_cols)} {op} {struct_fields_expr('old', version_cols)}"
            for op in "<>"
        )
    merge_result_expr = f"""CASE WHEN old IS NULL THEN 'inserted'
                      WHEN {is_older} THEN 'untouched'
                      WHEN {struct_fields_expr('new', value_cols)} = {struct_fields_expr('old', value_cols)} THEN 'same'
                      ELSE 'updated' END"""
    return joined.selectExpr(
        *key,
        "new.*",
        *(f"old.{name}" for name in preserved_cols),
        f"{merge_result_expr} AS merge_result",
        f"merge_result IN ('inserted', 'updated') OR {is_newer} AS must_be_written",
    )


def overwrite(
    target: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    version_cols: Sequence[str] = (),
    partitioner: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return `target` with `changes` upserted by key, keeping target rows that have a newer version.

    `partitioner` may repartition by columns that it derives from the key. Those columns remain in the
    result, and no further shuffle is needed. Keys containing a null never match.
    """
    combined = target.selectExpr("*", "false AS _is_new").union(
        changes.selectExpr(*target.columns, "true")
    )
    partitioned = partitioner(combined)
    partition_by = ", ".join(
        [*(name for name in partitioned.columns if name not in combined.columns), *key]
    )
    order_by = ", ".join(f"{name} DESC" for name in (*version_cols, "_is_new"))
    ranked = partitioned.selectExpr(
        "*", f"rank() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS _rank"
    )
    keep_condition = " OR ".join(["_rank = 1", *(f"{name} IS NULL" for name in key)])
    return ranked.filter(keep_condition).drop("_is_new", "_rank")
