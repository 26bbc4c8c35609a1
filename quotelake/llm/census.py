"""Compute corpus-wide frequencies for the hashes in each block of documents.

Documents are partitioned into blocks of a few megabytes. A block reports each distinct hash once, as
a four-byte fingerprint, to that hash's bucket, and the bucket responds in the same order. Even a hash
present in every document therefore shuffles only one entry per block, with no document ids attached.

Fingerprints occasionally collide, so a count may be overestimated but is never underestimated.
Every block receives the same count for a given hash.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from quotelake.llm.arrays import (
    to_binary_array,
    flatten,
    lengths_to_offsets,
    run_offsets,
)
from quotelake.llm.frames import group_round_robin, salt_hot_keys

BLOCK_BYTES = 4 << 20
REPORT_SCHEMA = "bucket int, block int, prints binary, counts binary, pages binary"

_RESPONSE_SCHEMA = "block int, bucket int, levels binary, homes binary"
_ROW_BYTES = 64


def partition_into_blocks(docs: DataFrame, block_bytes: int) -> tuple[GroupedData, int]:
    """Return the documents grouped by a new `block` column, and the number of blocks.

    Duplicate rows that would overflow a single block are salted across all blocks. All uses of the
    result within one query reuse the same shuffle files.
    """
    row_size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _ROW_BYTES
    salted_df, total_bytes = salt_hot_keys(
        docs.withColumn("draw", F.xxhash64("doc_id", "text")), row_size, block_bytes
    )
    n_blocks = max(
        math.ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    blocks_df = salted_df.withColumn(
        "block", F.pmod("draw", F.lit(n_blocks)).cast("int")
    ).drop("draw")
    return group_round_robin(blocks_df, "block", n_blocks), n_blocks


def sort_block(block: pa.Table) -> pa.Table:
    """Sort a block's rows deterministically, regardless of shuffle order."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


class BlockHashCounts:
    """The distinct hashes of one block, in the order shared by reports and responses."""

    def __init__(self, hashes: np.ndarray, buckets: int):
        keys = ((hashes >> 32) * buckets >> 32 << 32) | (hashes & 0xFFFFFFFF)
        self._order = np.argsort(keys)
        keys = keys[self._order]
        self._runs = run_offsets(keys)
        self._keys = keys[self._runs[:-1]]

    def report(self, block: int, pages: np.ndarray | None = None) -> pa.Table:
        """Build one report row per bucket. Pass `pages`, each hash's page in the block, to enable `homes`."""
        buckets = (self._keys >> 32).astype(np.int32)
        row_offsets = run_offsets(buckets)
        first_pages = pa.nulls(len(row_offsets) - 1, pa.binary())
        if pages is not None:
            min_pages = np.minimum.reduceat(pages[self._order], self._runs[:-1])
            first_pages = to_binary_array(min_pages.astype(np.uint16), row_offsets)
        return pa.table(
            {
                "bucket": buckets[row_offsets[:-1]],
                "block": np.full(len(row_offsets) - 1, block, np.int32),
                "prints": to_binary_array(self._keys.astype(np.uint32), row_offsets),
                "counts": to_binary_array(
                    np.diff(self._runs).astype(np.uint32), row_offsets
                ),
                "pages": first_pages,
            }
        )

    def levels(self, responses: pa.Table) -> np.ndarray:
        """Return `ceil(log2(count))` of each hash's corpus-wide count."""
        return self._for_each_hash(flatten(responses.sort_by("bucket")["levels"])[0])

    def homes(self, responses: pa.Table) -> np.ndarray:
        """Return the first page in the corpus containing each repeated hash, or 0 for unique hashes."""
        responses = responses.sort_by("bucket")
        first_pages = np.zeros(len(self._keys), np.int64)
        first_pages[flatten(responses["levels"])[0] > 0] = flatten(
            responses["homes"], np.int64
        )[0]
        return self._for_each_hash(first_pages)

    def _for_each_hash(self, values: np.ndarray) -> np.ndarray:
        expanded = np.empty(len(self._order), values.dtype)
        expanded[self._order] = np.repeat(values, np.diff(self._runs))
        return expanded


def aggregate_reports(reports: DataFrame, n_blocks: int) -> GroupedData:
    """Sum hash counts across all blocks and return one response per report row, grouped by block."""
    responses = group_round_robin(reports, "bucket", n_blocks).applyInArrow(
        _aggregate_bucket, _RESPONSE_SCHEMA
    )
    return group_round_robin(responses, "block", n_blocks)


def _aggregate_bucket(reports: pa.Table) -> pa.Table:
    reports = reports.sort_by("block")
    fingerprints, offsets = flatten(reports["prints"], np.uint32)
    sorted_keys = np.sort(
        fingerprints.astype(np.uint64) << 32
        | np.arange(len(fingerprints), dtype=np.uint64)
    )
    order = (sorted_keys & 0xFFFFFFFF).astype(np.int64)
    runs = run_offsets(sorted_keys >> 32)
    run_ids = np.empty(len(fingerprints), np.int32)
    run_ids[order] = np.repeat(np.arange(len(runs) - 1, dtype=np.int32), np.diff(runs))

    totals = np.diff(
        lengths_to_offsets(flatten(reports["counts"], np.uint32)[0][order])[runs]
    )
    levels = np.frexp(totals - 1)[1].astype(np.uint8)[run_ids]
    first_pages = pa.nulls(len(reports), pa.binary())
    if not reports["pages"].null_count:
        blocks = np.repeat(
            reports["block"].to_numpy().astype(np.int64), np.diff(offsets)
        )
        pages = blocks << 16 | flatten(reports["pages"], np.uint16)[0]
        first_pages = to_binary_array(
            pages[order[runs[run_ids[levels > 0]]]],
            lengths_to_offsets(levels > 0)[offsets],
        )
    columns = [
        reports["block"],
        reports["bucket"],
        to_binary_array(levels, offsets),
        first_pages,
    ]
    return pa.table(columns, ["block", "bucket", "levels", "homes"])
