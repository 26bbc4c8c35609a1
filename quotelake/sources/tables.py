"""Parquet tables that are published in full or by replacing complete partitions.

Spark can't overwrite files that it is reading, and an interrupted overwrite loses rows. Each publication
is therefore written to a new numbered folder, and is committed once Spark writes its `_SUCCESS` marker:

    000001-table/                           full table snapshot
    000002-partitions/part=2024-01-01_3/    replaced partitions only

Each partition is read only from its latest publication. Files are never modified in place or deleted,
and a table supports only one writer at a time.
"""

import copy
import json
import re
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake.functions.text import concat_distinct
from quotelake.operators.execution import spread
from quotelake.operators.merge import overwrite
from quotelake.sources.files import Folder, read_parquet
from quotelake.sources.scratch import materialize_and_measure

SOURCE_TIME = "unix_micros(extracted_at)"

_PUBLICATION_PATTERN = re.compile(r"\d+-(table|partitions)")
_BUILT_FROM_MARKER = "_built_from"
_LATEST_TIMES = "_latest_times"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Table:
    """A versioned Parquet table at `path` whose rows are unique by `key`.

    `partition` is a SQL expression with plain text values. `export` is an existing, read-only
    Parquet table that serves as the initial snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        *,
        partition: str | None = None,
        export: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.partition = partition
        self.export = export
        self._partition_terms = [partition]
        self._held: dict[str, list[str]] = {}

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def with_schema(self, schema: StructType) -> "Table":
        """Return a copy of this table with another schema. Columns missing from a file are read as null."""
        table = copy.copy(self)
        table.schema = schema
        return table

    def publications(self) -> list[str]:
        """List the committed publications, starting from the latest full snapshot."""
        committed = []
        for name in reversed(self._folders()):
            if name not in self._held and "_SUCCESS" in (
                entries := self.folder.names(name)
            ):
                self._held[name] = [
                    part.removeprefix("part=")
                    for part in entries
                    if part.startswith("part=")
                ]
            if name in self._held:
                committed.insert(0, name)
                if name.endswith("table"):
                    break
        return committed

    def exists(self) -> bool:
        return self.export is not None or bool(self.publications())

    def read(self, only: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, or `only` some partitions. Later publications don't affect the result."""
        if only is None:
            return self._read(lambda partition: True, "true")
        return self._read(
            set(only).__contains__, self.lies_in(set(only) - self._newest().keys())
        )

    def lies_in(self, partitions: Collection[str]) -> str:
        """Build a SQL predicate that matches rows in the given partitions."""
        return self._belongs_to(partitions)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partitions that the rows of `df` belong to."""
        return list(self.greatest(df, "0"))

    def greatest(self, df: DataFrame, expression: str) -> dict[str, int | None]:
        """Return the maximum of a SQL expression for each table partition present in `df`."""
        grouped = df.groupBy(*map(F.expr, self._partition_terms))
        max_df = grouped.agg(
            F.expr(f"string({self.partition}) AS name"),
            F.expr(f"max({expression}) AS value"),
        )
        return {
            name: value
            for name, value in max_df.select("name", "value").collect()
            if name is not None
        }

    def locate(
        self, df: DataFrame, condition: str = "true"
    ) -> tuple[DataFrame, list[str]]:
        """Materialize `df` and return it with the partitions of the rows that match `condition`."""
        partition_names = concat_distinct(f"if({condition}, {self.partition}, NULL)")
        materialized_df, metrics = materialize_and_measure(df, names=partition_names)
        return materialized_df, metrics["names"].split()

    def replace(self, df: DataFrame, built_from: str | None = None) -> DataFrame:
        """Replace the entire table with `df` and return the stored rows.

        For a derived table, `built_from` records the `version` of its source.
        """
        self._write(self._laid_out(df.select(self.columns)), "table", (), built_from)
        return self.read()

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[str] = (),
        built_from: str | None = None,
    ) -> None:
        """Atomically replace the partitions present in `df`, plus any listed in `partitions`."""
        self._write(
            self._laid_out(df.select(self.columns)),
            "partitions",
            partitions,
            built_from,
        )

    def overwrite(
        self,
        df: DataFrame,
        partitions: Collection[str],
        version: Sequence[str] = (),
        times: Mapping[str, int] | None = None,
        may_retire_export: bool = False,
    ) -> None:
        """Upsert `df`, replacing existing rows with the same key unless they have a later version.

        All rows of `df` must belong to `partitions`. The shuffle and sort used for the file layout also
        co-locate rows by key. `times` holds the partitions' `latest_times` after the upsert, if known.

        An export has no partition folders, so readers scan it even if few of its rows are still current.
        With `may_retire_export`, a first publication that rewrites most of it also migrates the rest.
        """
        if may_retire_export and self._cover_most_of_export(partitions):
            target_df = self.read().filter(
                " AND ".join(f"{term} IS NOT NULL" for term in self._partition_terms)
            )
            kind, layout_fn = "table", self._laid_out_wider
        else:
            target_df = self.read(partitions)
            kind = "partitions"
            layout_fn = self._laid_out
        self._write(
            overwrite(target_df, df, self.key, version, layout_fn),
            kind,
            (),
            None,
            times,
        )

    def latest_times(self, partitions: Collection[str]) -> dict[str, int]:
        """Return the maximum `SOURCE_TIME` of each given partition that has one. Exported rows have none.

        A partition is scanned only if its publication has no timestamp metadata.
        """
        latest = {
            partition: name
            for partition, name in self._newest().items()
            if partition in partitions
        }
        metadata = {
            name: json.loads(self.folder.read_text(f"{name}/{_LATEST_TIMES}"))
            for name in set(latest.values())
            if self.folder.has(f"{name}/{_LATEST_TIMES}")
        }
        times = {
            part: metadata[name].get(part)
            for part, name in latest.items()
            if name in metadata
        }
        if partitions_to_scan := latest.keys() - times.keys():
            times |= self.greatest(self.read(partitions_to_scan), SOURCE_TIME)
        return {
            partition: time for partition, time in times.items() if time is not None
        }

    def version(self) -> str:
        """Return the name of the latest publication, or an empty string if there is none."""
        return "".join(self.publications()[-1:])

    def changed_since(self, derived: "Table") -> set[str] | None:
        """Return the partitions published since `derived` was built from this table, or None for all."""
        marker_path = f"{derived.version()}/{_BUILT_FROM_MARKER}"
        if not derived.folder.has(marker_path):
            return None
        version = derived.folder.read_text(marker_path)
        names = self.publications()
        newer_publications = (
            names[names.index(version) + 1 :] if version in names else names
        )
        if any(name.endswith("table") for name in newer_publications):
            return None
        return {
            partition for name in newer_publications for partition in self._held[name]
        }

    def unused_folders(self) -> list[str]:
        """List the folders that predate the latest full snapshot. New readers never open them."""
        first = min(map(_publication_number, self.publications()), default=0)
        return [
            f"{self.folder.path}/{name}"
            for name in self._folders()
            if _publication_number(name) < first
        ]

    def _folders(self) -> list[str]:
        return sorted(
            filter(_PUBLICATION_PATTERN.fullmatch, self.folder.names()),
            key=_publication_number,
        )

    def _newest(self) -> dict[str, str]:
        return {
            partition: name
            for name in self.publications()
            for partition in self._held[name]
        }

    def _read(
        self, should_read: Callable[[str], bool], export_predicate: str
    ) -> DataFrame:
        names = self.publications()
        latest = {partition: name for name in names for partition in self._held[name]}
        selected = [
            f"{name}/part={partition}"
            for partition, name in latest.items()
            if should_read(partition)
        ]
        paths = [
            f"{self.folder.path}/{name}"
            for name in (selected if self.partition else names)
        ]
        if self.export is None or (names and names[0].endswith("table")):
            return read_parquet(self.spark, self.schema, paths)
        export_df = read_parquet(self.spark, self.schema, [self.export])
        export_df = export_df.filter(
            f"{export_predicate} AND NOT {self._belongs_to(latest)}"
        )
        return (
            export_df.unionByName(read_parquet(self.spark, self.schema, paths))
            if paths
            else export_df
        )

    def _belongs_to(self, partitions: Collection[str]) -> str:
        return _in_predicate(self.partition, partitions)

    def _cover_most_of_export(self, partitions: Collection[str]) -> bool:
        """Check whether nothing is published yet and `partitions` contain over half of the export's rows."""
        if self.export is None or self.publications():
            return False
        return (
            self.read()
            .selectExpr(f"2 * count_if({self.lies_in(partitions)}) > count(*)")
            .first()[0]
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return (
            self._clustered(df.withColumn("part", F.expr(self.partition)))
            if self.partition
            else df
        )

    def _laid_out_wider(self, df: DataFrame) -> DataFrame:
        """Repartition into twice a merge's tasks, so up to twice its rows keep the same sort size per task."""
        num_tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        num_tasks = max(num_tasks, self.spark.sparkContext.defaultParallelism)
        return df.withColumn("part", F.expr(self.partition)).repartition(
            2 * num_tasks, "part"
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", "part")

    def _write(
        self,
        df: DataFrame,
        kind: str,
        partitions: Collection[str],
        built_from: str | None,
        times: Mapping[str, int] | None = None,
    ) -> None:
        name = f"{max(map(_publication_number, self._folders()), default=0) + 1:06d}-{kind}"
        if built_from is not None:
            self.folder.create_text(f"{name}/{_BUILT_FROM_MARKER}", built_from)
        if times is not None:
            self.folder.create_text(f"{name}/{_LATEST_TIMES}", json.dumps(times))
        # An empty partition still needs a folder to supersede its previous version.
        for partition in partitions:
            self.folder.make(f"{name}/part={partition}")
        writer = df.write
        if self.partition:
            writer = df.sortWithinPartitions("part", *self.key).write.partitionBy(
                "part"
            )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(f"{self.folder.path}/{name}", mode="append")


class FactTable(Table):
    """A table keyed by stock and date, partitioned by the date's `period` (month or year) and a hash bucket.

    Partition names combine the period's start date and the bucket. Each partition is written by a
    single task, so `buckets` should scale with the number of stocks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        period: str,
        buckets: int,
        export: str | None = None,
    ):
        self.dated_by = key[1]
        self.bucket = f"pmod(xxhash64(stock_id), {buckets})"
        self.period = f"trunc({self.dated_by}, '{period}')"
        partition = f"concat({self.period}, '_', {self.bucket})"
        super().__init__(spark, path, schema, key, partition=partition, export=export)
        self._buckets = buckets
        self._partition_terms = [self.period, self.bucket]

    @staticmethod
    def partitions_in(
        periods: Collection[str], buckets: Collection[str | int]
    ) -> list[str]:
        return [f"{period}_{bucket}" for period in periods for bucket in buckets]

    @staticmethod
    def buckets_of(partitions: Collection[str]) -> set[str]:
        return {partition.split("_")[1] for partition in partitions}

    def read_buckets(
        self, buckets: Collection[str], without: Collection[str] = ()
    ) -> DataFrame:
        """Read the full history of the stocks in `buckets`, excluding published partitions in `without`."""
        return self._read(
            lambda partition: partition.split("_")[1] in buckets
            and partition not in without,
            _in_predicate(self.bucket, buckets),
        )

    def divided_at(self, partitions: Collection[str]) -> tuple[list[str], list[str]]:
        """Split the published partitions that share a bucket with `partitions` into (recent, older).

        In each bucket, the recent range starts at the last published partition before the earliest given one.
        """
        by_bucket = {bucket: [] for bucket in self.buckets_of(partitions)}
        for partition in sorted(self._newest()):
            by_bucket.get(partition.split("_")[1], []).append(partition)
        earliest = {
            partition.split("_")[1]: partition
            for partition in sorted(partitions, reverse=True)
        }
        recent, older = [], []
        for bucket, published in by_bucket.items():
            split_index = max(bisect_left(published, earliest[bucket]) - 1, 0)
            recent += published[split_index:]
            older += published[:split_index]
        return recent, older

    def read_since(self, start_date: date) -> DataFrame:
        """Read the rows dated on or after `start_date`."""
        date_predicate = f"{self.dated_by} >= DATE '{start_date}'"
        first_period = max(
            (
                partition[:10]
                for partition in self._newest()
                if partition[:10] <= str(start_date)
            ),
            default="",
        )
        return self._read(lambda partition: partition >= first_period, "true").filter(
            date_predicate
        )

    def lies_in(self, partitions: Collection[str]) -> str:
        """Add a lower date bound, which, unlike the partition expression, can be pushed down to Parquet."""
        if not partitions:
            return "false"
        start_date = min(partitions).split("_")[0]
        return f"({self.dated_by} >= DATE '{start_date}' AND {super().lies_in(partitions)})"

    def _belongs_to(self, partitions: Collection[str]) -> str:
        """Match numeric partition IDs, since formatting a row's partition name costs more than reading it."""
        if not partitions:
            return "false"
        pairs = (
            partition.split("_")
            for partition in sorted(partitions)
            if partition != _NULL_PARTITION
        )
        ids = ", ".join(
            str(_epoch_day(day) * self._buckets + int(bucket)) for day, bucket in pairs
        )
        return f"(unix_date({self.period}) * {self._buckets}L + {self.bucket} IN ({ids or 'NULL'}))"

    def _clustered(self, df: DataFrame) -> DataFrame:
        return spread(df, "part")


def _publication_number(publication: str) -> int:
    return int(publication.split("-")[0])


def _epoch_day(day: str) -> int:
    return int(np.datetime64(day, "D").astype(np.int64))


def _in_predicate(expression: str | None, values: Collection[str]) -> str:
    return (
        f"(string({expression}) IN ({', '.join(map(repr, sorted(values)))}))"
        if values
        else "false"
    )
