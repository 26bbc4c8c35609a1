"""Skew-tolerant window functions over ordered groups.

A standard window processes a whole group in one task. Normal-sized groups still take that path,
while skewed groups are range-partitioned into slices. Each slice is windowed independently and then
adjusted with a one-row summary of the surrounding slices, so both paths give the same result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.skew import find_hot_keys
from quotelake.sources.scratch import materialize


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by the non-null `key` columns and totally ordered by `order`, nulls first."""

    key: tuple[str, ...]
    order: tuple[str, ...]
    ordinary: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        *,
        distinct: bool = False,
        total: int | None = None,
    ) -> "OrderedGroups":
        """Detect hot keys and range-partition their rows into slices.

        `distinct` deduplicates the rows first. `total` is the row count, if already known.
        """
        key, order = tuple(key), tuple(order)
        regular_rows, sliced = df, None
        if hot_keys := find_hot_keys(df, key, total):
            regular_rows = hot_keys.without(df)
            skewed_rows = hot_keys.only(df)
            if distinct:
                skewed_rows = skewed_rows.distinct()
            partitioned = skewed_rows.repartitionByRange(hot_keys.tasks, *key, *order)
            # Materialize the slices because range boundaries can differ between evaluations.
            sliced = materialize(
                partitioned.withColumn("_slice", F.spark_partition_id())
            )
        if distinct:
            regular_rows = regular_rows.repartition(*key).distinct()
        return cls(key, order, regular_rows, sliced)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "OrderedGroups":
        """Apply a transformation that filters rows or adds columns."""
        sliced = None if self.sliced is None else func(self.sliced)
        return replace(self, ordinary=func(self.ordinary), sliced=sliced)

    def annotate(
        self,
        *,
        running: Mapping[str, str] | None = None,
        previous: Mapping[str, str] | None = None,
        following: Mapping[str, str] | None = None,
    ) -> "OrderedGroups":
        """Add window columns. Each argument maps new column names to SQL expressions.

        `running` computes a cumulative sum including the current row. `previous` and `following` are
        lag and lead ignoring nulls; wrap the expression in a struct to respect nulls.
        """
        window_cols = _WindowColumns(running or {}, previous or {}, following or {})
        regular_rows = self.ordinary.selectExpr(
            "*", *window_cols.over(self.key, self.order)
        )
        sliced = None if self.sliced is None else self._annotate_slices(window_cols)
        return replace(self, ordinary=regular_rows, sliced=sliced)

    def rows(self) -> DataFrame:
        if self.sliced is None:
            return self.ordinary
        return self.ordinary.unionByName(self.sliced.drop("_slice"))

    def _annotate_slices(self, window_cols: "_WindowColumns") -> DataFrame:
        slice_key = [*self.key, "_slice"]
        summaries = self.sliced.groupBy(*slice_key).agg(
            *map(F.expr, window_cols.summary(self.order))
        )
        # Safe to broadcast: about one row per hot key and per task, both bounded by `find_hot_keys`.
        carryover = summaries.selectExpr(*slice_key, *window_cols.carried(self.key))
        return (
            self.sliced.selectExpr("*", *window_cols.over(slice_key, self.order))
            .join(F.broadcast(carryover), slice_key)
            .selectExpr(*self.sliced.columns, *window_cols.corrected())
        )


@dataclass(frozen=True)
class _WindowColumns:
    """SQL expression builder for the requested columns at each stage of a sliced window."""

    running: Mapping[str, str]
    previous: Mapping[str, str]
    following: Mapping[str, str]

    def _each(self, running: str, previous: str, following: str) -> list[str]:
        template_groups = (
            (running, self.running),
            (previous, self.previous),
            (following, self.following),
        )
        return [
            template.format(name=name, value=value)
            for template, columns in template_groups
            for name, value in columns.items()
        ]

    def over(self, key: Sequence[str], order: Sequence[str]) -> list[str]:
        window = f"PARTITION BY {', '.join(key)} ORDER BY {', '.join(order)}"
        return self._each(
            f"sum({{value}}) OVER ({window} ROWS UNBOUNDED PRECEDING) AS {{name}}",
            f"lag({{value}}) IGNORE NULLS OVER ({window}) AS {{name}}",
            f"lead({{value}}) IGNORE NULLS OVER ({window}) AS {{name}}",
        )

    def summary(self, order: Sequence[str]) -> list[str]:
        agg_suffix = f"({{value}}, struct({', '.join(order)})) FILTER (WHERE ({{value}}) IS NOT NULL)"
        return self._each(
            "sum({value}) AS {name}",
            f"max_by{agg_suffix} AS {{name}}",
            f"min_by{agg_suffix} AS {{name}}",
        )

    def carried(self, key: Sequence[str]) -> list[str]:
        window = f"OVER (PARTITION BY {', '.join(key)} ORDER BY _slice)"
        return self._each(
            f"sum({{name}}) {window} - {{name}} AS _carried_{{name}}",
            f"lag({{name}}) IGNORE NULLS {window} AS _carried_{{name}}",
            f"lead({{name}}) IGNORE NULLS {window} AS _carried_{{name}}",
        )

    def corrected(self) -> list[str]:
        coalesce_template = "coalesce({name}, _carried_{name}) AS {name}"
        return self._each(
            "{name} + _carried_{name} AS {name}", coalesce_template, coalesce_template
        )


def with_position(
    df: DataFrame,
    order: Sequence[str],
    key: Sequence[str] = (),
    total: int | None = None,
) -> DataFrame:
    """Add `position`, a 1-based row number by `order`, per key or globally if no key is given."""
    if not key:
        return with_position(
            df.withColumn("_all", F.lit(0)), order, ["_all"], total
        ).drop("_all")
    groups = OrderedGroups.of(df, key, order, total=total)
    return groups.annotate(running={"position": "1"}).rows()


def find_consecutive_runs(
    groups: OrderedGroups, value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per run of consecutive rows with equal `value_cols` in a group (gaps and islands).

    The result has the key and value columns, a 1-based `run_no` and `run_length`. The structs `first`,
    `last` and `next` hold the order columns of the run's first row, last row and the row after it.
    """
    value_struct = f"struct({', '.join(value_cols)})"
    order_struct = f"struct({', '.join(groups.order)})"
    is_run_start = f"NOT (before <=> {value_struct})"
    is_run_end = f"NOT (after <=> {value_struct})"
    start_struct = f"struct(position, {order_struct} AS place)"
    return (
        groups.annotate(
            running={"position": "1"},
            previous={"before": value_struct},
            following={"after": value_struct, "next": order_struct},
        )
        .transform(lambda df: df.filter(f"{is_run_start} OR {is_run_end}"))
        .annotate(
            running={"run_no": f"CAST({is_run_start} AS INT)"},
            previous={"opening": start_struct},
        )
        .rows()
        .filter(is_run_end)
        .withColumn("opening", F.expr(f"if({is_run_start}, {start_struct}, opening)"))
        .selectExpr(
            *groups.key,
            *value_cols,
            "run_no",
            "position - opening.position + 1 AS run_length",
            "opening.place AS first",
            f"{order_struct} AS last",
            "next",
        )
    )
