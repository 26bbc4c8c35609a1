"""Append-only tables, stored as plain Parquet directories that any batch or streaming reader can open."""

import re
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quotelake import schemas
from quotelake.functions.times import utc_date
from quotelake.sources.files import Folder, read_parquet

IdRange = Sequence[int | None]

_ARCHIVED_BEFORE_MARKER = "_archived_before"
_OTHER_FEED = "other"
# Sorts after every date, so responses with a null timestamp always stay in the live tier.
_UNKNOWN_DAY = "unknown"


class Log:
    """An append-only table at `path`, unique by `key`. The first key column is an id that increases over time.

    `partitions` maps partition column names to SQL expressions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        *,
        partitions: Mapping[str, str] | None = None,
        compression: str = "snappy",
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.partitions = dict(partitions or {})
        self.compression = compression

    def read(self, partition_filter: str = "true") -> DataFrame:
        """Read the partitions that match the SQL predicate `partition_filter`."""
        partition_fields = [StructField(name, StringType()) for name in self.partitions]
        paths = [self.folder.path] if self.folder.has("") else []
        df = read_parquet(
            self.spark, StructType([*self.schema, *partition_fields]), paths
        )
        return df.filter(partition_filter).drop(*self.partitions)

    def append_new(self, df: DataFrame, id_range: IdRange | None = None) -> None:
        """Append only rows with new keys, so an interrupted append can be retried safely."""
        self.append(
            filter_new_rows(self.read(), df, self.key, id_range)
            if self.folder.has("")
            else df
        )

    def append(self, df: DataFrame) -> None:
        partition_exprs = (
            f"{expression} AS {name}" for name, expression in self.partitions.items()
        )
        writer = df.selectExpr(*self.schema.names, *partition_exprs).write.partitionBy(
            *self.partitions
        )
        # Commit files per task. Otherwise the next append would commit files left by an interrupted one.
        writer.option("mapreduce.fileoutputcommitter.algorithm.version", 2)
        writer.parquet(self.folder.path, mode="append", compression=self.compression)


def filter_new_rows(
    existing: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    id_range: IdRange | None,
) -> DataFrame:
    """Return the `incoming` rows whose key is not in `existing`.

    Only existing ids within the incoming `id_range` are compared, which lets Parquet statistics skip
    almost all of a large log. The range is computed from `incoming` if not provided.
    """
    min_id, max_id = id_range or incoming.agg(F.min(key[0]), F.max(key[0])).first()
    return incoming.join(
        existing.filter(F.col(key[0]).between(min_id, max_id)), list(key), "left_anti"
    )


class RawLog:
    """The log of all delivered responses, partitioned by feed and UTC day, in live and archive tiers.

    A cutoff date separates the tiers: earlier days are read from the archive, and all others from the
    live directory. Each response is therefore in exactly one tier, even if a job is interrupted.
    `export` is an existing, read-only Parquet table of additional live rows.
    """

    PARTITIONS = {
        "feed": f"if(api_called IN {schemas.FEEDS}, api_called, '{_OTHER_FEED}')",
        "day": f"coalesce(string({utc_date('extracted_at')}), '{_UNKNOWN_DAY}')",
    }

    def __init__(self, live_files: Log, archive_files: Log, export: str | None = None):
        self.spark = live_files.spark
        self.live_files = live_files
        self.archive_files = archive_files
        self.export = export

    def archived_before(self) -> str:
        """Return the cutoff (the first day of the live tier), or an empty string if nothing is archived."""
        return max(self.archive_files.folder.names(_ARCHIVED_BEFORE_MARKER), default="")

    def hand_over(self, cutoff: date) -> None:
        """Switch reads of days before `cutoff` to the archive, which must already contain them."""
        self.archive_files.folder.make(f"{_ARCHIVED_BEFORE_MARKER}/{cutoff}")

    def read(self, feeds: Sequence[str] = ()) -> DataFrame:
        """Read both the live and archive tiers, optionally filtered to `feeds`."""
        cutoff = self.archived_before()
        return (
            self._live(feeds, cutoff).union(self._archived(feeds, cutoff))
            if cutoff
            else self._live(feeds, cutoff)
        )

    def live(self) -> DataFrame:
        return self._live((), self.archived_before())

    def archived(self) -> DataFrame:
        return self._archived((), self.archived_before())

    def recent(self, min_rows: int) -> DataFrame:
        """Read enough recent day partitions to include the latest `min_rows` responses."""
        live_folder = self.live_files.folder
        cutoff = self.archived_before()
        days = {
            day.removeprefix("day=")
            for feed in schemas.FEEDS
            for day in live_folder.names(f"feed={feed}")
        }
        days = sorted(
            (day for day in days if cutoff <= day < _UNKNOWN_DAY), reverse=True
        )
        for exponent in range(len(days).bit_length()):
            df = self._live((), days[2**exponent - 1]).filter(
                "extracted_at IS NOT NULL"
            )
            if df.count() >= min_rows:
                return df
        return self.read()

    def append_new(self, df: DataFrame, id_range: IdRange | None = None) -> None:
        """Append responses not yet in either tier. Late arrivals for archived days go directly to the archive."""
        new_rows = filter_new_rows(self.read(), df, ["id"], id_range)
        cutoff = self.archived_before()
        if cutoff:
            self.archive_files.append(new_rows.filter(is_before(cutoff)))
        self.live_files.append(new_rows.filter(_is_live(cutoff)))

    def read_stream(self, **options: str) -> DataFrame:
        """Read the full log as a stream. A response is emitted again when it is archived."""
        sources = [self.live_files.folder, self.archive_files.folder]
        for folder in sources:
            folder.make()
        # A file stream accepts a directory or a glob pattern, but not a plain file path.
        export_globs = [re.sub(r".\Z", r"[\g<0>]", self.export)] if self.export else []
        reader = self.spark.readStream.schema(schemas.RAW_LOG_SCHEMA).options(
            recursiveFileLookup=True, **options
        )
        return reduce(
            DataFrame.union,
            map(reader.parquet, [*(folder.path for folder in sources), *export_globs]),
        )

    def unused_folders(self) -> list[str]:
        """List the live-tier partition directories for archived days, which new readers no longer use."""
        live_folder = self.live_files.folder
        cutoff_dir = f"day={self.archived_before()}"
        feeds = [name for name in live_folder.names() if name.startswith("feed=")]
        return [
            f"{live_folder.path}/{feed}/{day}"
            for feed in feeds
            for day in live_folder.names(feed)
            if "day=" < day < cutoff_dir
        ]

    def _live(self, feeds: Sequence[str], start_day: str) -> DataFrame:
        live_rows = self.live_files.read(
            f"{_feed_predicate('feed', feeds)} AND day >= '{start_day}'"
        )
        if self.export is None:
            return live_rows
        exported = read_parquet(self.spark, self.live_files.schema, [self.export])
        return exported.filter(
            f"{_feed_predicate('api_called', feeds)} AND {_is_live(start_day)}"
        ).union(live_rows)

    def _archived(self, feeds: Sequence[str], cutoff: str) -> DataFrame:
        return self.archive_files.read(
            f"{_feed_predicate('feed', feeds)} AND day < '{cutoff}'"
        )


def is_before(day: date | str) -> str:
    """Build a SQL predicate matching responses extracted before the given UTC day."""
    return f"extracted_at < TIMESTAMP_LTZ '{day}T00:00:00Z'"


def _is_live(cutoff: str) -> str:
    return f"(extracted_at IS NULL OR NOT {is_before(cutoff)})" if cutoff else "true"


def _feed_predicate(column: str, feeds: Sequence[str]) -> str:
    return f"{column} IN ({', '.join(map(repr, feeds))})" if feeds else "true"
