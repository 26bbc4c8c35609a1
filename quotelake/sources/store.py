"""Medallion storage layout: raw log (bronze), watchlist and facts (silver), and snapshots (gold)."""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotelake import schemas
from quotelake.sources.files import Folder
from quotelake.sources.logs import Log, RawLog
from quotelake.sources.scratch import Scratch
from quotelake.sources.tables import FactTable, Table

DEFAULT_BUCKETS = 2

_BUCKETS_MARKER = "_buckets"
_EXPORT_MARKER = "_export"
_ADDED_MEASURES_MARKER = "_added_measures"


class Store:
    """Catalog of the tables under one root location. A missing location is treated as an empty store."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.location = self.folder.path
        self.buckets = int(self._setting(_BUCKETS_MARKER) or DEFAULT_BUCKETS)
        self._export = self._setting(_EXPORT_MARKER)

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        location: str | None = None,
        buckets: int = DEFAULT_BUCKETS,
    ) -> "Store":
        """Create an empty store. Without a location, it uses temporary storage until the application ends.

        Fact tables are hash-bucketed by stock, and `buckets` can't be changed later. An update rewrites
        one period of one bucket, so size the buckets to hold at most a few hundred MB of prices per month.
        """
        if buckets < 1:
            raise ValueError("There must be at least one bucket.")
        folder = Folder(spark, location) if location else Scratch(spark, "store")
        if folder.names():
            raise FileExistsError(f"{folder.path} isn't empty.")
        folder.create_text(_BUCKETS_MARKER, str(buckets))
        return cls(spark, folder.path)

    @classmethod
    def from_export(
        cls,
        spark: SparkSession,
        data_dir: str,
        location: str | None = None,
        buckets: int = DEFAULT_BUCKETS,
    ) -> "Store":
        """Create a store seeded from exported tables, which are read in place and never modified."""
        empty_store = cls.create(spark, location, buckets)
        empty_store.folder.create_text(_EXPORT_MARKER, Folder(spark, data_dir).uri)
        return cls(spark, empty_store.location)

    def table(
        self, name: str, schema: StructType | str, key: Sequence[str] = (), **options
    ) -> Table:
        """Return a versioned table by name. Jobs also use this to declare their private tables."""
        return Table(self.spark, f"{self.location}/{name}", schema, key, **options)

    def fact_table(
        self, name: str, schema: str, key: Sequence[str], period: str
    ) -> FactTable:
        """Return a fact table, whose key must start with the stock ID and a date column."""
        path = f"{self.location}/{name}"
        return FactTable(
            self.spark, path, schema, key, period, self.buckets, self._exported(name)
        )

    def log(
        self, name: str, schema: StructType | str, key: Sequence[str], **options
    ) -> Log:
        """Return an append-only table by name."""
        return Log(self.spark, f"{self.location}/{name}", schema, key, **options)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a result table and return a DataFrame that reads it back."""
        return self.table(name, df.schema).replace(df)

    def _setting(self, name: str) -> str | None:
        return self.folder.read_text(name) if self.folder.has(name) else None

    def _exported(self, name: str) -> str | None:
        is_exported = self._export and Folder(self.spark, self._export).has(
            f"{name}.parquet"
        )
        return f"{self._export}/{name}.parquet" if is_exported else None

    @cached_property
    def raw_log(self) -> RawLog:
        make_log = partial(
            self.log,
            schema=schemas.RAW_LOG_SCHEMA,
            key=["id"],
            partitions=RawLog.PARTITIONS,
        )
        name = "bronze_api_responses"
        return RawLog(
            make_log(name),
            make_log("bronze_archive", compression="zstd"),
            self._exported(name),
        )

    @cached_property
    def stocks(self) -> Table:
        return self.table(
            "dim_stocks",
            schemas.STOCKS_SCHEMA,
            ["id"],
            export=self._exported("dim_stocks"),
        )

    @cached_property
    def purged_ids(self) -> Log:
        """The IDs of deleted stocks, which are never reused."""
        return self.log("purged_stock_ids", "id bigint", ["id"])

    @cached_property
    def prices(self) -> FactTable:
        schema = f"{schemas.DAILY_PRICES_SCHEMA}, {schemas.LINEAGE_DDL}"
        return self.fact_table("fact_daily_prices", schema, schemas.PRICE_KEY, "month")

    @property
    def statements(self) -> FactTable:
        added_ddl = "".join(f"{name} bigint, " for name in self.added_measures())
        schema = f"{schemas.STATEMENTS_SCHEMA}, {added_ddl}{schemas.LINEAGE_DDL}"
        return self.fact_table(
            "fact_balance_sheets", schema, schemas.STATEMENT_KEY, "year"
        )

    @cached_property
    def gold_prices(self) -> Table:
        return self.table(
            "gold_latest_prices", schemas.GOLD_PRICES_SCHEMA, ["stock_id"]
        )

    @cached_property
    def gold_statements(self) -> Table:
        return self.table(
            "gold_latest_balance_sheets",
            schemas.GOLD_STATEMENTS_SCHEMA,
            ["stock_id", "period_type"],
        )

    def facts(self, feed: str) -> FactTable:
        """Return the target fact table for a feed."""
        return self.prices if feed == schemas.PRICE_FEED else self.statements

    def quarantine(self, feed: str) -> Log:
        """Return a feed's rejected records table. Loads append to the version the last replay committed."""
        folder = self.rebuilt_quarantine(feed).version() or "initial"
        return self.log(
            f"quarantine/{feed}/{folder}",
            schemas.QUARANTINE_SCHEMA,
            ["response_id", "entry_key"],
        )

    def rebuilt_quarantine(self, feed: str) -> Table:
        """Return the versioned table to which a replay writes a feed's rebuilt quarantine."""
        return self.table(f"quarantine/{feed}", schemas.QUARANTINE_SCHEMA)

    def core_tables(self) -> list[Table]:
        """Return the watchlist, fact and snapshot tables."""
        return [
            self.stocks,
            self.prices,
            self.statements,
            self.gold_prices,
            self.gold_statements,
        ]

    def added_measures(self) -> dict[str, str]:
        """Map each measure column added to the original statement schema to its vendor key."""
        names = self.folder.names(_ADDED_MEASURES_MARKER)
        return {
            name: self.folder.read_text(f"{_ADDED_MEASURES_MARKER}/{name}")
            for name in names
        }

    def record_added_measure(self, column: str, vendor_key: str) -> None:
        """Register a new statement column so that readers see it and subsequent loads populate it."""
        self.folder.create_text(f"{_ADDED_MEASURES_MARKER}/{column}", vendor_key)
