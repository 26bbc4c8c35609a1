"""Helpers for comparing Spark results with expected rows and DuckDB reference queries."""

import math
import uuid
from collections.abc import Callable
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quotelake.operators.skew import MAX_GROUP_ROWS_SETTING
from quotelake.sources.exports import TABLE_SCHEMAS


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def hot_key_settings(max_group_rows: int) -> dict[str, str]:
    """Return settings that lower the hot-key threshold so small tables trigger skew handling."""
    return {MAX_GROUP_ROWS_SETTING: str(max_group_rows)}


def count_shuffled_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and count its shuffled rows, with auto-broadcast joins disabled to mimic large tables."""
    return sum(stage.shuffleWriteRecords() for stage in _run_and_get_stages(spark, job))


def count_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and count the rows it reads across all file scans."""
    return sum(stage.inputRecords() for stage in _run_and_get_stages(spark, job))


def _run_and_get_stages(spark: SparkSession, job: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {
        stage_id
        for info in jobs
        for stage_id in info.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def run_sql(sql: str, export_dir: str) -> pa.Table:
    """Run DuckDB SQL with the export's tables as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(export_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sort_for_comparison(rows: list[tuple]) -> list[tuple]:
    """Sort by non-float columns first, so that floating-point noise doesn't change the order."""
    float_columns = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row: tuple) -> list:
        column_order = sorted(range(len(row)), key=float_columns.__contains__)
        return [(row[i] is not None, row[i]) for i in column_order]

    return sorted(rows, key=sort_key)


def rows(df: DataFrame, *expressions: str) -> list[tuple]:
    """Collect all columns, or the given SQL expressions, as tuples sorted with nulls first."""
    return sort_for_comparison(to_tuples(df.selectExpr(*expressions or "*").toArrow()))


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], in_order: bool = False
) -> None:
    if not in_order:
        actual = sort_for_comparison(actual)
        expected = sort_for_comparison(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    actual: pa.Table, sql: str, export_dir: str, in_order: bool = False
) -> None:
    expected = run_sql(sql, export_dir)
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    assert_same_rows(to_tuples(actual), to_tuples(expected), in_order)


def _normalize_type(data_type: pa.DataType) -> str:
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
