"""An as-of join between two tables that have at most one row per key and date."""

from typing import Literal

from pyspark.sql import DataFrame


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    date_col: str,
    same_day: Literal["before", "after"],
) -> DataFrame:
    """Add `before` and `after` structs holding the nearest preceding and following rows of `right`.

    `same_day` selects which struct receives an exact date match. Both tables are unioned and sorted
    in one shuffle, which avoids joining each left row to every right row with the same key.
    """
    right_struct = f"struct({', '.join(name for name in right.columns if name != key)})"
    tiebreak_order = "DESC" if same_day == "before" else "ASC"
    window = f"OVER (PARTITION BY {key} ORDER BY {date_col}, _is_mark {tiebreak_order})"
    return (
        left.selectExpr("*", "false AS _is_mark")
        .unionByName(
            right.selectExpr(
                key, date_col, "true AS _is_mark", f"{right_struct} AS _mark"
            ),
            allowMissingColumns=True,
        )
        .selectExpr(
            "*",
            f"lag(_mark) IGNORE NULLS {window} AS before",
            f"lead(_mark) IGNORE NULLS {window} AS after",
        )
        .filter("NOT _is_mark")
        .drop("_mark", "_is_mark")
    )
