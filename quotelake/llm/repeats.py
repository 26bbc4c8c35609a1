"""Exact substring deduplication with suffix arrays: remove passages that occur in an earlier document.

A suffix array for a large corpus does not fit on one machine, so Spark co-locates identical substrings
and many small suffix arrays are built instead:

1. Texts are shuffled once into blocks, and `census` finds the anchors that occur more than once.
2. The `passages` around those anchors are deduplicated within each block and shuffled by partition key.
3. Passages are indexed a few keys at a time, and interval expansion on their Burrows-Wheeler
   transform (`bwt`) finds the windows that also occur in an earlier document.
4. The matches are shuffled back to their blocks, where the duplicate spans are removed.

Hashes only determine where bytes are compared, so collisions can affect performance but not correctness.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm import census, passages
from quotelake.llm.arrays import (
    batches,
    to_binary_array,
    flatten,
    to_list_array,
    lengths_to_offsets,
    expand_ranges,
    run_offsets,
    mix64,
    find_true_runs,
)
from quotelake.llm.bwt import find_min_owners
from quotelake.llm.frames import group_round_robin, pack_columns
from quotelake.llm.passages import Block, Runs

# A match covers `count` windows from `start` in a block. They are confirmed duplicates if `like` is
# `_REPEATED`; otherwise they inherit the duplicate status of the windows starting at offset `like`.
_MATCH_DTYPE = np.dtype(
    [("block", "i8"), ("start", "i8"), ("count", "i8"), ("like", "i8")]
)
_REPEATED = -1
_PASSAGE_DTYPE = np.dtype(
    [("block", "i8"), ("start", "i8"), ("count", "i8"), ("owner", "i8"), ("home", "u8")]
)

_INDEX_BYTES = 1 << 16


def find_duplicate_spans(
    docs: DataFrame,
    min_length: int = 50,
    *,
    whole_characters: bool = False,
    anchor_length: int = 32,
    block_bytes: int = census.BLOCK_BYTES,
) -> DataFrame:
    """Find all bytes covered by a substring of `min_length` bytes that also occurs under a smaller `doc_id`.

    Matching runs on the original texts as UTF-8, and never crosses document boundaries. Each row is
    returned with `text` replaced by `n_bytes`, `spans` (the maximal removed ranges, as byte offsets
    `start` and `end`) and `kept` (the remaining bytes). With `whole_characters`, spans are extended
    to character boundaries so that `kept` is valid UTF-8.

    A null text is treated as empty, and a text under `min_length` bytes is unchanged. Duplicates within
    a document, or between rows with the same `doc_id`, are retained. A null `doc_id` sorts last.
    `anchor_length` and `block_bytes` only affect how the work is partitioned.
    """
    if min_length < 1 or anchor_length < 1:
        raise ValueError("min_length and anchor_length must be positive.")
    packed_row = pack_columns(docs, "text", "n_bytes", "spans", "kept")
    rows = docs.select(
        packed_row,
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").alias("text"),
    )
    blocks, n_blocks = census.partition_into_blocks(rows, block_bytes)
    stages = _DedupStages(min_length, anchor_length, n_blocks, whole_characters)

    reports = blocks.applyInArrow(
        lambda docs: stages.report(docs), census.REPORT_SCHEMA
    )
    messages = blocks.cogroup(census.aggregate_reports(reports, n_blocks)).applyInArrow(
        lambda docs, anchor_stats: stages.send_passages(docs, anchor_stats),
        "bucket int, passages binary, text binary, findings binary",
    )
    by_bucket = group_round_robin(messages, "bucket", n_blocks)
    matches = by_bucket.applyInArrow(
        lambda messages: stages.compare(messages), "block int, findings binary"
    )
    output_template = rows.selectExpr(
        "row",
        "CAST(NULL AS long) AS n_bytes",
        "CAST(NULL AS array<struct<start: long, end: long>>) AS spans",
        "CAST(NULL AS binary) AS kept",
    )
    deduplicated = blocks.cogroup(
        group_round_robin(matches, "block", n_blocks)
    ).applyInArrow(
        lambda docs, matches: stages.cut(docs, matches), output_template.schema
    )
    return deduplicated.select("row.*", "n_bytes", "spans", "kept")


def remove_duplicate_spans(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Remove the spans found by `find_duplicate_spans` from `text`, extended to character boundaries.

    Non-empty documents whose text is removed entirely are dropped. A null text becomes empty.
    """
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", "text")
    rows = rows.withColumn("doc", F.col("doc").withField("text", F.lit("")))
    result = find_duplicate_spans(rows, min_length, whole_characters=True).filter(
        "n_bytes = 0 OR length(kept) > 0"
    )
    updated_doc = F.col("doc").withField("text", F.col("kept").cast("string"))
    return result.select(updated_doc.alias("doc")).select("doc.*")


def _build_records(
    dtype: np.dtype, block_id: int | np.ndarray, starts: np.ndarray, *other_fields
) -> np.ndarray:
    records = np.empty(len(starts), dtype)
    for name, values in zip(
        dtype.names, (block_id, starts, *other_fields), strict=True
    ):
        records[name] = values
    return records


def _coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, ends, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


@dataclass(frozen=True)
class _DedupStages:
    """Per-block and per-bucket task logic for the four deduplication stages."""

    window: int
    anchor_length: int
    buckets: int
    whole_characters: bool

    def report(self, docs: pa.Table) -> pa.Table:
        runs = Block(census.sort_block(docs), self.window).anchored_runs(
            self.anchor_length
        )
        anchor_counts = census.BlockHashCounts(runs.keys, self.buckets)
        return anchor_counts.report(
            docs["block"][0].as_py(), runs.starts // passages.PAGE_BYTES
        )

    def send_passages(self, docs: pa.Table, anchor_stats: pa.Table) -> pa.Table:
        block = Block(census.sort_block(docs), self.window)
        block_id = docs["block"][0].as_py()
        runs = block.anchored_runs(self.anchor_length)
        anchor_counts = census.BlockHashCounts(runs.keys, self.buckets)
        levels = anchor_counts.levels(anchor_stats)
        page_keyed_runs = Runs(
            runs.starts,
            runs.counts,
            anchor_counts.homes(anchor_stats).astype(np.uint64),
        )
        matches = []

        def deduplicate_runs(runs: Runs) -> Runs:
            owner_ids = block.owners(runs)
            canonical = passages.find_canonical_indices(block.passages(runs), owner_ids)
            is_canonical = canonical == np.arange(len(canonical))
            references = np.where(
                owner_ids > owner_ids[canonical], _REPEATED, runs.starts[canonical]
            )
            matches.append(
                _build_records(
                    _MATCH_DTYPE, block_id, runs.starts, runs.counts, references
                )[~is_canonical]
            )
            return runs[is_canonical]

        rare_runs = passages.merge_adjacent_runs(
            page_keyed_runs[(levels > 0) & (levels <= passages.COMMON_LEVEL)]
        )
        common_runs = runs[
            (levels > passages.COMMON_LEVEL) & (levels <= passages.CROWDED_LEVEL)
        ]
        hot_runs = block.single_windows(
            deduplicate_runs(runs[levels > passages.CROWDED_LEVEL])
        )
        candidates = deduplicate_runs(rare_runs + common_runs + hot_runs)
        return self._mail(block, block_id, candidates, np.concatenate(matches))

    def _mail(
        self, block: Block, block_id: int, runs: Runs, matches: np.ndarray
    ) -> pa.Table:
        """Pack passages into one shuffle row per bucket, spreading the block's local matches across the rows."""
        buckets = (mix64(runs.keys) % self.buckets).astype(np.int32)
        order = np.argsort(buckets)
        runs, buckets = runs[order], buckets[order]
        row_offsets = run_offsets(buckets)
        text, offsets = flatten(block.passages(runs))
        records = _build_records(
            _PASSAGE_DTYPE,
            block_id,
            runs.starts,
            runs.counts,
            block.owners(runs),
            runs.keys,
        )
        return pa.table(
            {
                "bucket": buckets[row_offsets[:-1]],
                "passages": to_binary_array(records, row_offsets),
                "text": to_binary_array(text, offsets[row_offsets]),
                "findings": to_binary_array(
                    matches, np.linspace(0, len(matches), len(row_offsets), dtype=int)
                ),
            }
        )

    def compare(self, messages: pa.Table) -> pa.Table:
        records = flatten(messages["passages"], _PASSAGE_DTYPE)[0]
        texts = to_binary_array(
            flatten(messages["text"])[0],
            lengths_to_offsets(records["count"] + self.window - 1),
        )
        is_duplicate = (
            records["owner"]
            > records["owner"][passages.find_canonical_indices(texts, records["owner"])]
        )
        duplicates = records[is_duplicate]
        matches = [
            flatten(messages["findings"], _MATCH_DTYPE)[0],
            _build_records(
                _MATCH_DTYPE,
                duplicates["block"],
                duplicates["start"],
                duplicates["count"],
                _REPEATED,
            ),
        ]
        key_order = np.flatnonzero(~is_duplicate)[
            np.argsort(records["home"][~is_duplicate])
        ]
        records = records[key_order]
        texts = texts.take(key_order)
        key_offsets = run_offsets(records["home"])
        for start, end in batches(
            lengths_to_offsets(records["count"] + self.window - 1)[key_offsets],
            _INDEX_BYTES,
        ):
            batch = slice(key_offsets[start], key_offsets[end])
            matches.append(self._search(records[batch], texts[batch]))

        matches = np.concatenate(matches)
        matches = matches[np.argsort(matches["block"])]
        row_offsets = run_offsets(matches["block"])
        block_ids = matches["block"][row_offsets[:-1]].astype(np.int32)
        return pa.table(
            {"block": block_ids, "findings": to_binary_array(matches, row_offsets)}
        )

    def _search(self, records: np.ndarray, texts: pa.Array) -> np.ndarray:
        text, offsets = flatten(texts)
        is_window_start = _coverage_mask(
            len(text), offsets[:-1], offsets[:-1] + records["count"]
        )
        owner_ids = np.where(
            is_window_start,
            np.repeat(records["owner"], np.diff(offsets)),
            passages.MAX_OWNER_ID,
        )
        match_starts = np.flatnonzero(
            is_window_start
            & (find_min_owners(text, owner_ids, self.window) < owner_ids)
        )
        passage_indices = np.repeat(
            np.arange(len(records)), np.diff(np.searchsorted(match_starts, offsets))
        )
        match_runs = passages.merge_adjacent_runs(
            Runs(match_starts, np.ones_like(match_starts), passage_indices)
        )
        starts = (
            records["start"][match_runs.keys]
            + match_runs.starts
            - offsets[match_runs.keys]
        )
        return _build_records(
            _MATCH_DTYPE,
            records["block"][match_runs.keys],
            starts,
            match_runs.counts,
            _REPEATED,
        )

    def cut(self, docs: pa.Table, matches: pa.Table) -> pa.Table:
        docs = census.sort_block(docs)
        text, offsets = flatten(docs["text"])
        is_removed = self._removed_bytes(
            text, flatten(matches["findings"], _MATCH_DTYPE)[0]
        )
        boundaries = np.unique(np.concatenate([offsets, *find_true_runs(is_removed)]))
        starts = boundaries[:-1][is_removed[boundaries[:-1]]]
        ends = boundaries[1:][is_removed[boundaries[:-1]]]
        span_offsets = np.searchsorted(starts, offsets)
        doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        return pa.table(
            {
                "row": docs["row"],
                "n_bytes": np.diff(offsets),
                "spans": to_list_array(spans, span_offsets),
                "kept": to_binary_array(
                    text[~is_removed],
                    offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )

    def _removed_bytes(self, text: np.ndarray, matches: np.ndarray) -> np.ndarray:
        confirmed = matches[matches["like"] == _REPEATED]
        refs = matches[matches["like"] != _REPEATED]
        is_duplicate = _coverage_mask(
            len(text), confirmed["start"], confirmed["start"] + confirmed["count"]
        )
        copies = expand_ranges(refs["start"], refs["count"])
        originals = expand_ranges(refs["like"], refs["count"])
        # Propagate twice: a hot anchor's window can be deduplicated both as part of its run and individually.
        for _ in range(2):
            is_duplicate[copies] |= is_duplicate[originals]
        starts, ends = find_true_runs(is_duplicate)
        ends = ends + self.window - 1
        if self.whole_characters:
            is_continuation_byte = np.append(text & 0xC0 == 0x80, False)
            for _ in range(3):
                starts = starts - (is_continuation_byte[starts] & (starts > 0))
                ends = ends + is_continuation_byte[ends]
        return _coverage_mask(len(text), starts, ends)
