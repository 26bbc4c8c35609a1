import itertools
import random
import threading

import pytest

from quotelake.operators.asof import asof_join
from quotelake.operators.components import connected_components
from quotelake.operators.execution import run_concurrently
from quotelake.operators.histories import map_histories
from quotelake.operators.merge import compare, overwrite
from quotelake.operators.ranking import last_per_key
from quotelake.operators.sequences import (
    OrderedGroups,
    with_position,
    find_consecutive_runs,
)
from quotelake.operators.skew import find_hot_keys, join_lookup
from tests.builders import make_dataframe
from tests.support import assert_same_rows, hot_key_settings, rows, settings

pytestmark = pytest.mark.usefixtures("spark")


def table(schema: str, records):
    column_names = [column.split()[0] for column in schema.split(",")]
    return make_dataframe(
        schema, [dict(zip(column_names, record)) for record in records]
    )


@pytest.fixture(scope="module")
def events():
    """Return skewed (key, time, id, value) rows: about half share a key, and most of those share a time."""
    rng = random.Random(1)
    return [
        (
            rng.choice("hhhhabcd"),
            rng.choice((None, 5, 5, 5, n)),
            n,
            rng.choice((None, None, 1, 1, 1, 2)),
        )
        for n in range(240)
    ]


@pytest.fixture(params=[10_000, 40, 3], ids=["plain", "one_hot_key", "all_sliced"])
def groups(request, spark, events):
    source = table("key string, at int, id int, value int", events + events[::3])
    with settings(spark, hot_key_settings(request.param)):
        groups = OrderedGroups.of(source, ["key"], ["at", "id"], distinct=True)
    assert (groups.sliced is None) == (request.param == 10_000)
    return groups


def group_by_key(events):
    sorted_events = sorted(
        events, key=lambda event: (event[0], event[1] is not None, event[1:3])
    )
    return [
        list(group)
        for _, group in itertools.groupby(sorted_events, key=lambda event: event[0])
    ]


def test_window_results_are_independent_of_group_slicing(groups, events):
    def first_non_null_value(candidates):
        return next((event[3] for event in candidates if event[3] is not None), None)

    annotated = groups.annotate(
        running={"n": "1"}, previous={"p": "value"}, following={"f": "value"}
    )
    assert_same_rows(
        rows(annotated.rows()),
        [
            (
                *event,
                i + 1,
                first_non_null_value(reversed(group[:i])),
                first_non_null_value(group[i + 1 :]),
            )
            for group in group_by_key(events)
            for i, event in enumerate(group)
        ],
    )


def test_consecutive_runs_span_slice_boundaries(groups, events):
    expected = []
    for group in group_by_key(events):
        runs = [
            list(run) for _, run in itertools.groupby(group, key=lambda event: event[3])
        ]
        for run_no, (run, next_run) in enumerate(
            itertools.zip_longest(runs, runs[1:]), start=1
        ):
            expected.append(
                (
                    run[0][0],
                    run_no,
                    len(run),
                    run[0][2],
                    run[-1][2],
                    next_run and next_run[0][2],
                )
            )
    columns = (
        "key",
        "run_no",
        "run_length",
        "first.id AS a",
        "last.id AS b",
        "next.id AS c",
    )
    assert_same_rows(rows(find_consecutive_runs(groups, ["value"]), *columns), expected)


def test_hot_key_is_split_into_balanced_slices(spark):
    source = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "7 AS at", "id"
    )
    with settings(spark, hot_key_settings(1000)):
        groups = OrderedGroups.of(source, ["key"], ["at", "id"])
    slice_sizes = [
        size for (size,) in rows(groups.sliced.groupBy("_slice").count(), "count")
    ]
    assert sum(slice_sizes) == 10_000 and max(slice_sizes) < 2000
    assert groups.ordinary.filter("key = -1").isEmpty()


def test_detects_hot_key_in_highly_compressed_table(spark, tmp_path):
    spark.range(3_000_000).selectExpr("CAST(id = 0 AS INT) AS key").write.parquet(
        str(tmp_path / "rows")
    )
    assert rows(
        find_hot_keys(spark.read.parquet(str(tmp_path / "rows")), ["key"]).keys
    ) == [(0,)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_keeps_hot_key_distributed_across_partitions(spark, how):
    source = spark.range(0, 9000, 1, 6).selectExpr(
        "if(id % 3 = 0, id % 2, id) AS key", "id"
    )
    lookup = spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS value")
    with settings(
        spark, hot_key_settings(100) | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined = rows(
            join_lookup(source, lookup, ["key"], how), "*", "spark_partition_id()"
        )
    assert [row[:3] for row in joined] == rows(source.join(lookup, "key", how))
    assert len({partition_id for key, _, _, partition_id in joined if key == 0}) == 6


def test_global_row_numbers_are_consecutive_across_slices(spark):
    with settings(spark, hot_key_settings(50)):
        result = with_position(
            spark.range(500).selectExpr("499 - id AS value"), ["value"]
        )
    assert rows(result) == [(value, value + 1) for value in range(500)]


def test_last_per_key_returns_whole_row_and_sorts_nulls_first():
    source = table(
        "key int, at int, id int, value int",
        [(1, None, 9, 5), (1, 0, 1, 6), (1, 0, 2, None)],
    )
    assert rows(last_per_key(source, ["key"], ["at", "id"])) == [(1, 0, 2, None)]


def test_merge_upserts_whole_rows_and_ignores_stale_changes():
    schema = "key int, value int, at int"
    target = table(schema, [(1, 5, 2), (2, 5, None), (3, None, 2), (4, 5, 2)])
    changes = table(schema, [(1, 6, 1), (2, None, 1), (3, None, 3), (5, 7, None)])
    unversioned, versioned = (
        compare(target, changes, ["key"], ["value"], version)
        for version in ([], ["at"])
    )
    result_columns = ("key", "merge_result", "must_be_written")
    assert rows(unversioned, *result_columns) == [
        (1, "updated", True),
        (2, "updated", True),
        (3, "same", False),
        (5, "inserted", True),
    ]
    assert rows(versioned, *result_columns) == [
        (1, "untouched", False),
        (2, "updated", True),
        (3, "same", True),
        (5, "inserted", True),
    ]
    merged = overwrite(target, versioned.filter("must_be_written"), ["key"])
    assert rows(merged) == [
        (1, 5, 2),
        (2, None, 1),
        (3, None, 3),
        (4, 5, 2),
        (5, 7, None),
    ]


@pytest.mark.parametrize(
    ("same_day", "middle"), [("before", (5, 5, 8)), ("after", (5, 2, 5))]
)
def test_asof_join_finds_nearest_match_in_each_direction(same_day, middle):
    left_df = table("key int, day int", [(1, 1), (1, 5), (1, 9), (2, 6)])
    right_df = table("key int, day int", [(1, 2), (1, 5), (1, 8), (3, 6)])
    actual = rows(
        asof_join(left_df, right_df, "key", "day", same_day),
        "day",
        "before.day AS a",
        "after.day AS b",
    )
    assert actual == [(1, None, 2), middle, (6, None, None), (9, 8, None)]


def test_connected_components_handles_chain_and_star_graphs():
    chain = random.Random(2).sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 160)),
        (900, 900),
        (71, 70),
        (70, 71),
    ]
    expected = (
        dict.fromkeys(chain, -30)
        | dict.fromkeys([500, *range(100, 160)], 100)
        | {70: 70, 71: 70}
    )
    assert rows(connected_components(table("a bigint, b bigint", edges))) == sorted(
        expected.items()
    )


@pytest.mark.parametrize("batch_rows", ["1", "7", "10000"])
def test_map_histories_reassembles_histories_across_arrow_batches(spark, batch_rows):
    def running_total(history):
        return {
            "price_date": history["price_date"],
            "total": history["price_date"].cumsum(),
        }

    stock_days = [
        (stock_id, day) for stock_id in range(-3, 30) for day in range(abs(stock_id))
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        source = table("stock_id bigint, price_date bigint", stock_days[::-1])
        actual = rows(
            map_histories(source, running_total, "price_date bigint, total bigint")
        )
    assert actual == [
        (stock_id, day, day * (day + 1) // 2) for stock_id, day in stock_days
    ]


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    failed, finished = threading.Event(), []

    def fail():
        failed.set()
        raise ValueError("first step")

    with pytest.raises(ValueError, match="first step"):
        run_concurrently(spark, fail, lambda: finished.append(failed.wait(30)))
    assert finished == [True]
