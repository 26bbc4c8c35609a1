"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are written there as Parquet to truncate lineage and survive executor loss.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quotelake.sources.files import Folder

_current_scratch: ContextVar["Scratch | None"] = ContextVar("scratch", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions may fall back to the system temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return checkpoint_dir or f"file:{tempfile.gettempdir()}"


class Scratch(Folder):
    """A uniquely named temporary directory that is deleted when the application exits.

    When used as a context manager, it is deleted at the end of the block instead.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        name = f"quotelake-{purpose}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{shared_root(spark).rstrip('/')}/{name}")
        self.make()
        self._fs.deleteOnExit(self._root)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as Parquet in this directory and read them back."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._fs.cancelDeleteOnExit(self._root)
        self._fs.delete(self._root, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and store them until the enclosing `short_lived` block or the application ends."""
    return (_current_scratch.get() or Scratch(rows.sparkSession, "rows")).keep(rows)


def materialize_and_measure(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute scalar SQL aggregates over them in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(F.expr(sql).alias(name) for name, sql in aggregates.items())
    )
    return materialize(observed), observation.get


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete all data materialized within this block on exit."""
    with Scratch(spark, "rows") as scratch:
        token = _current_scratch.set(scratch)
        try:
            yield
        finally:
            _current_scratch.reset(token)
