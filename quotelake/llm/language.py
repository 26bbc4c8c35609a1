"""Language identification using prediction by partial matching (PPM).

Each language has a static byte context tree, trained once. A text is assigned to the language whose
tree gives the shortest arithmetic code length. Escapes follow method C with exclusions; see Moffat,
"Implementing the PPM data compression scheme" (1990).

A *gram* is a byte n-gram (a context plus the next byte), packed into an integer whose top byte is its length.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.arrays import flatten, run_offsets
from quotelake.llm.frames import Workspace, is_bottom_k_candidate, pack_columns
from quotelake.operators.ranking import top_per_key

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_LENGTH_SHIFT = 56
_BYTES_AT_ONCE = 1 << 21

# Sorted n-grams, their code lengths, sorted contexts, and their escape code lengths.
ContextTree = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """The trained context tree for each language, and the maximum context length."""

    trees: dict[str, ContextTree]
    order: int


def fit_languages(
    labelled_df: DataFrame,
    order: int = 4,
    docs_per_language: int = 1000,
    max_grams: int = 2_000_000,
) -> LanguageModel:
    """Train a PPM model for each `lang` on untruncated `text`, with contexts of up to `order` bytes.

    Training uses a hash-based sample of at most `docs_per_language` documents per language. The model
    is broadcast to every executor, so it is capped at `max_grams`: the rarest n-grams are pruned and
    back off to shorter contexts. Rows with a null `lang` or null or empty text are ignored, and
    duplicate rows count once.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must lie between 0 and 6.")
    valid_df = labelled_df.filter("lang IS NOT NULL AND text != ''")
    hashed_df = valid_df.select("lang", "text", F.xxhash64("doc_id", "text")).toDF(
        "lang", "text", "draw"
    )
    with Workspace(labelled_df.sparkSession, "languages") as workspace:
        sample_keys = workspace.keep(
            _bottom_k_per_language(hashed_df.select("lang", "draw"), docs_per_language)
        )
        sample_df = hashed_df.join(
            F.broadcast(sample_keys), ["lang", "draw"], "left_semi"
        ).distinct()
        n_partitions = labelled_df.sparkSession.sparkContext.defaultParallelism
        partial_counts = sample_df.repartition(n_partitions, "draw").mapInArrow(
            lambda batches: _count_ngrams(batches, order),
            "lang string, gram long, n long",
        )
        counts = workspace.keep(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        )
        frequent_grams = counts.filter(
            F.col("n") > _find_pruning_threshold(counts, max_grams)
        ).toArrow()
    trees = {}
    for lang in sorted(frequent_grams["lang"].unique().to_pylist()):
        lang_grams = frequent_grams.filter(
            pc.equal(frequent_grams["lang"], lang)
        ).sort_by("gram")
        trees[lang] = _build_context_tree(
            lang_grams["gram"].to_numpy(), lang_grams["n"].to_numpy()
        )
    return LanguageModel(trees, order)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred`, its posterior probability `score`, and `bits_per_byte`.

    Only `text` is used, without truncation. Text that is null or has no letters gets `und`, score 0
    and a null `bits_per_byte`, as does every text if the model has no languages. Ties in code length
    are broken alphabetically by language. Duplicate rows are preserved.
    """
    trees_bc = docs.sparkSession.sparkContext.broadcast(model.trees)
    order = model.order

    @F.arrow_udf("lang_pred string, score double, bits_per_byte double")
    def predict(texts: pa.Array) -> pa.Array:
        return _predict(texts, trees_bc.value, order)

    valid_text = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    output_cols = ["lang_pred", "score", "bits_per_byte"]
    return docs.select(
        pack_columns(docs, *output_cols), F.inline(F.array(predict(valid_text)))
    ).select("row.*", *output_cols)


def is_accepted(min_score: float = 0.5, max_bits_per_byte: float = 8.0) -> Column:
    """Return a filter for texts with a confident language prediction and an acceptable compression rate."""
    meets_thresholds = (F.col("score") > min_score) & (
        F.col("bits_per_byte") <= max_bits_per_byte
    )
    return (F.col("lang_pred") != UNDETERMINED) & meets_thresholds


def compute_code_lengths(
    texts: pa.Array, trees: dict[str, ContextTree], order: int
) -> np.ndarray:
    """Return code lengths in bits, with one row per text and one column per language."""
    bits = np.zeros((len(texts), len(trees)))
    for grams, rows, starts in _iter_ngram_slices(texts, order):
        encoded = pa.array(grams).dictionary_encode()
        distinct_grams, inverse = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        gram_indices = inverse.take(encoded.indices.to_numpy())
        for column, tree in enumerate(trees.values()):
            bits[rows, column] += np.add.reduceat(
                _ngram_cost_bits(distinct_grams, tree).take(gram_indices), starts
            )
    return bits


def _predict(texts: pa.Array, trees: dict[str, ContextTree], order: int) -> pa.Array:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    is_scorable = (sizes > 0) & bool(trees)
    bits = (
        compute_code_lengths(texts, trees, order)
        if trees
        else np.zeros((len(texts), 1))
    )
    min_bits = bits.min(axis=1)
    columns = [
        pa.array([*trees, UNDETERMINED]).take(
            np.where(is_scorable, bits.argmin(axis=1), len(trees))
        ),
        pa.array(is_scorable / np.exp2(min_bits[:, None] - bits).sum(axis=1)),
        pa.array(min_bits / np.maximum(sizes, 1), mask=~is_scorable),
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "bits_per_byte"])


def _iter_ngram_slices(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each slice, yield the longest n-gram ending at each byte, plus the texts' row indices and offsets."""
    text, offsets = flatten(texts)
    for start in range(0, len(text), _BYTES_AT_ONCE):
        end = min(start + _BYTES_AT_ONCE, len(text))
        padded = np.append(np.zeros(7, np.uint8), text[max(start - 7, 0) : end])[
            start - end - 7 :
        ]
        grams = _last_bytes(
            np.ndarray(end - start, ">i8", padded, strides=1), order + 1
        )
        for length in range(order, 0, -1):
            prefix_ends = offsets + length - 1
            prefix_ends = (
                prefix_ends[(prefix_ends >= start) & (prefix_ends < end)] - start
            )
            grams[prefix_ends] = _last_bytes(grams[prefix_ends], length)
        slice_offsets = offsets.clip(start, end) - start
        rows = np.flatnonzero(np.diff(slice_offsets))
        yield grams, rows, slice_offsets[rows]


def _last_bytes(grams: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    return grams & ((1 << 8 * length) - 1) | length << _LENGTH_SHIFT


def _drop_first_byte(grams: np.ndarray) -> np.ndarray:
    return _last_bytes(grams, (grams >> _LENGTH_SHIFT) - 1)


def _contexts(grams: np.ndarray) -> np.ndarray:
    return _last_bytes(grams >> 8, (grams >> _LENGTH_SHIFT) - 1)


def _bottom_k_per_language(hashes_df: DataFrame, k: int) -> DataFrame:
    doc_counts = (
        hashes_df.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
    n_docs = F.create_map(*map(F.lit, chain(*doc_counts))).cast("map<string, long>")[
        F.col("lang")
    ]
    candidates = hashes_df.filter(is_bottom_k_candidate(F.col("draw"), k, n_docs))
    return top_per_key(candidates.distinct(), ["lang"], ["draw"], k)


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for grams, _, _ in _iter_ngram_slices(
                batch["text"].filter(pc.equal(batch["lang"], lang)), order
            ):
                grams, counts = np.unique(grams, return_counts=True)
                while len(grams):
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(grams)),
                            "gram": grams,
                            "n": counts,
                        }
                    )
                    has_context = grams >> _LENGTH_SHIFT > 1
                    grams, inverse = np.unique(
                        _drop_first_byte(grams[has_context]), return_inverse=True
                    )
                    counts = np.bincount(inverse, counts[has_context]).astype(np.int64)


def _find_pruning_threshold(counts: DataFrame, max_grams: int) -> int:
    """Return the count at or below which n-grams must be pruned to fit within `max_grams`.

    The histogram is safe to collect: the number of distinct counts is at most about sqrt(sample size).
    """
    for count, gram_total in sorted(
        counts.groupBy("n").count().collect(), reverse=True
    ):
        max_grams -= gram_total
        if max_grams < 0:
            return count
    return 0


def _build_context_tree(grams: np.ndarray, counts: np.ndarray) -> ContextTree:
    """Convert n-gram counts to code lengths.

    After an escape, bytes seen in the context are excluded from the next shorter context. This scales
    all remaining probabilities there by the same factor, so it is included in the escape probability.
    """
    runs = run_offsets(_contexts(grams))
    starts, n_symbols = runs[:-1], np.diff(runs)
    totals = np.add.reduceat(counts, starts) + n_symbols
    denominators = np.repeat(totals, n_symbols)
    suffix_idx = np.searchsorted(grams, _drop_first_byte(grams))
    excluded_probs = np.where(
        grams >> _LENGTH_SHIFT > 1,
        counts[suffix_idx] / denominators[suffix_idx],
        1 / 256,
    )
    escape_probs = n_symbols / totals / (1 - np.add.reduceat(excluded_probs, starts))
    return (
        grams,
        _probabilities_to_bits(counts / denominators),
        _contexts(grams[starts]),
        _probabilities_to_bits(escape_probs),
    )


def _probabilities_to_bits(probabilities: np.ndarray) -> np.ndarray:
    """Return code lengths rounded to multiples of 2 ** -24, so sums are exact and independent of batching."""
    return np.round(-np.log2(probabilities) * 2**24) / 2**24


def _ngram_cost_bits(query_grams: np.ndarray, tree: ContextTree) -> np.ndarray:
    """Return each n-gram's code length, backing off to shorter contexts and finally to an 8-bit literal."""
    grams, gram_bits, contexts, escape_bits = tree
    bits = np.zeros(len(query_grams))
    pending = np.arange(len(query_grams))
    while len(pending):
        indices = np.searchsorted(grams, query_grams).clip(max=len(grams) - 1)
        is_match = grams[indices] == query_grams
        is_exhausted = query_grams == 0
        bits[pending] += np.where(is_match, gram_bits[indices], 8.0 * is_exhausted)
        pending = pending[~is_match & ~is_exhausted]
        query_grams = query_grams[~is_match & ~is_exhausted]
        query_contexts = _contexts(query_grams)
        indices = np.searchsorted(contexts, query_contexts).clip(max=len(contexts) - 1)
        bits[pending] += np.where(
            contexts[indices] == query_contexts, escape_bits[indices], 0.0
        )
        query_grams = _drop_first_byte(query_grams)
    return bits
