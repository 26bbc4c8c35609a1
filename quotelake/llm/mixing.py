"""Mix sources to target weights using hierarchical token budgets by domain, language and source.

Uses only DataFrame functions. Texts are scanned twice, to count tokens and to sample, and are never sorted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.frames import (
    Workspace,
    lookup_join,
    pack_columns,
    exclusive_prefix_sum,
)

LEVELS = ("domain", "lang", "source")
UNKNOWN = "unknown"


@dataclass(frozen=True)
class MixtureConfig:
    """Target composition and size of a data mixture.

    `domains` maps each source to its domain; unmapped sources use `default_domain`. `weights` are
    relative to a node's siblings, and keyed by its path (`books`, `books/fr`, `books/fr/novels`) or
    by its name under any parent (`*/fr`, `*/*/novels`). They default to 1, and 0 excludes a node.

    The target size is `total_tokens` if set, otherwise `corpus_share` times the corpus token count. No
    source is read more than `max_epochs` times, so the mixture is smaller if there is not enough data.
    """

    weights: Mapping[str, float] = field(default_factory=dict)
    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if (
            min(
                self.total_tokens or 0,
                self.corpus_share,
                self.max_epochs,
                *self.weights.values(),
            )
            < 0
        ):
            raise ValueError("Weights, sizes and epochs can't be negative.")


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, as a proxy for the token count."""
    return F.regexp_count(text, F.lit(r"\S+"))


def compute_token_budgets(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return one row per leaf (`domain`, `lang`, `source`) with its `documents`, `tokens` and `budget`."""
    with Workspace(docs.sparkSession, "budgets") as workspace:
        budgets = _allocate_budgets(
            _assign_leaves(docs, config, token_count), config, workspace
        )
        return Workspace(docs.sparkSession, "budgets").keep(budgets)


def mix_sources(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Sample the mixture, returning one row per document and zero-based `epoch` in which it is sampled.

    Each node splits its budget among its children by weight. A child's shortfall is redistributed to
    its siblings, and moves up the tree only when they are also exhausted. Each leaf uses a new seeded
    document order per epoch, and selects the longest prefix of whole documents that fits its budget.
    Also adds `domain`, `n_tokens` and `draw`, the sampling hash that orders documents within an epoch.

    `token_count` defaults to the word count. A null text or count is treated as 0 tokens, and a leaf
    without tokens produces no rows. A null `lang` or `source` is budgeted as `unknown`. Rows with the
    same `doc_id` and text always get the same sampling hash, so they are selected or dropped together.
    """
    assigned = _assign_leaves(docs, config, token_count)
    with Workspace(docs.sparkSession, "mixing") as workspace:
        doc_sizes = workspace.keep(assigned.drop("row"))
        budgets = _allocate_budgets(doc_sizes, config, workspace).filter("budget > 0")
        leaves = workspace.keep(
            budgets.selectExpr(
                *LEVELS,
                "CAST(budget DIV tokens AS int) AS last_epoch",
                "budget % tokens AS remainder",
                f"{2**63 - 1} DIV ceil(sqrt(documents)) AS draws_per_part",
            )
        )
        cutoffs = _compute_sampling_cutoffs(doc_sizes, leaves, config.seed, workspace)
        plan = leaves.join(cutoffs, list(LEVELS), "left").select(
            *LEVELS, "last_epoch", "cutoff"
        )
        plan = Workspace(docs.sparkSession, "mixture").keep(plan)

    with_plan = lookup_join(assigned, plan, LEVELS, "identity")
    with_epoch = with_plan.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), "last_epoch"))
    )
    hashed = with_epoch.withColumn("draw", _sampling_hash("epoch", config.seed))
    sampled = hashed.filter("epoch < last_epoch OR draw <= cutoff")
    return sampled.select("row.*", "domain", "n_tokens", "epoch", "draw")


def _map_lookup(mapping: Mapping, key: Column, value_type: str) -> Column:
    return F.create_map(*map(F.lit, chain(*mapping.items()))).cast(
        f"map<string, {value_type}>"
    )[key]


def _assign_leaves(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None
) -> DataFrame:
    domain = _map_lookup(config.domains, F.col("source"), "string")
    token_count = word_count(F.col("text")) if token_count is None else token_count
    return docs.select(
        pack_columns(docs, "domain", "n_tokens", "epoch", "draw"),
        F.coalesce(domain, F.lit(config.default_domain)).alias("domain"),
        *(F.coalesce(name, F.lit(UNKNOWN)).alias(name) for name in LEVELS[1:]),
        F.greatest(token_count, F.lit(0)).cast("long").alias("n_tokens"),
        F.xxhash64("doc_id", "text").alias("identity"),
    )


def _sampling_hash(epoch_col: str, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch_col, "identity"), 1)


def _weight(path: Sequence[str], config: MixtureConfig) -> Column:
    weights = {key: float(weight) for key, weight in config.weights.items()}
    keys = F.concat_ws("/", *path), F.concat(F.lit("*/" * (len(path) - 1)), path[-1])
    return F.coalesce(
        *(_map_lookup(weights, key, "double") for key in keys), F.lit(1.0)
    )


def _allocate_budgets(
    doc_sizes: DataFrame, config: MixtureConfig, workspace: Workspace
) -> DataFrame:
    """Aggregate capacities bottom-up, then allocate token budgets top-down."""
    paths = [LEVELS[:depth] for depth in range(1, len(LEVELS) + 1)]
    leaves = doc_sizes.groupBy(*LEVELS).agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    )
    is_included = F.least(*(_weight(path, config) for path in paths)) > 0
    capacity = F.when(
        is_included, F.floor(F.col("tokens") * config.max_epochs)
    ).otherwise(0)
    leaves = workspace.keep(
        leaves.withColumns({"capacity": capacity, "root": F.lit(0)})
    )

    target_tokens = F.coalesce(
        F.lit(config.total_tokens), F.floor(F.sum("tokens") * config.corpus_share)
    )
    budgets = leaves.groupBy("root").agg(
        F.least(target_tokens, F.sum("capacity")).alias("budget")
    )
    for path in paths:
        parent_cols = ["root", *path[:-1]]
        nodes = (
            leaves.filter("capacity > 0")
            .groupBy("root", *path)
            .agg(F.sum("capacity").alias("capacity"))
        )
        weighted = nodes.withColumn("weight", _weight(path, config))
        budgets = _allocate_to_children(
            weighted.join(budgets, parent_cols), parent_cols, path[-1]
        )
    leaf_budgets = leaves.join(budgets, ["root", *LEVELS], "left")
    return leaf_budgets.selectExpr(
        *LEVELS, "documents", "tokens", "coalesce(budget, 0) AS budget"
    )


def _allocate_to_children(
    nodes: DataFrame, parent_cols: Sequence[str], child_col: str
) -> DataFrame:
    """Split the parent's `budget`: each child gets `weight` times a common rate, capped at its `capacity`.

    This is weighted water-filling: children saturate in order of capacity per weight. Treating any prefix
    of them as saturated implies a rate for the rest, and the maximum of these rates is the correct one.
    Tokens lost to rounding are assigned by the largest remainder method.
    """
    siblings = Window.partitionBy(*parent_cols)
    rate_cap = F.col("capacity") / F.col("weight")
    saturated_capacity = exclusive_prefix_sum(
        "capacity", parent_cols, [rate_cap, child_col]
    )
    active_weight = exclusive_prefix_sum(
        "weight", parent_cols, [rate_cap.desc(), F.desc(child_col)]
    ) + F.col("weight")
    with_rate = nodes.withColumn(
        "rate", (F.col("budget") - saturated_capacity) / active_weight
    )
    with_share = with_rate.withColumn(
        "share", F.least("capacity", F.max("rate").over(siblings) * F.col("weight"))
    )
    floored = F.floor("share")
    unallocated = F.col("budget") - F.sum(floored).over(siblings)
    rank = F.row_number().over(
        siblings.orderBy(
            floored >= F.col("capacity"), floored - F.col("share"), child_col
        )
    )
    return with_share.select(
        *parent_cols,
        child_col,
        (floored + (rank <= unallocated).cast("long")).alias("budget"),
    )


def _compute_sampling_cutoffs(
    doc_sizes: DataFrame, leaves: DataFrame, seed: int, workspace: Workspace
) -> DataFrame:
    """Compute the inclusive sampling hash cutoff for each leaf's last epoch.

    For a leaf with n documents, the hash range is split into about sqrt(n) buckets. Prefix sums over
    the buckets locate the one where the budget runs out, so only that bucket needs to be sorted.
    """
    hashed = lookup_join(doc_sizes, leaves.filter("remainder > 0"), LEVELS, "identity")
    hashed = hashed.withColumn("draw", _sampling_hash("last_epoch", seed))
    hashed = hashed.withColumn("part", F.expr("draw DIV draws_per_part"))
    buckets = hashed.groupBy(*LEVELS, "remainder", "part").agg(
        F.sum("n_tokens").alias("tokens")
    )
    buckets = buckets.withColumn(
        "room", F.col("remainder") - exclusive_prefix_sum("tokens", LEVELS, ["part"])
    )
    cutoff_buckets = workspace.keep(
        buckets.filter("room >= 0 AND room < tokens").select(*LEVELS, "part", "room")
    )

    candidates = lookup_join(hashed, cutoff_buckets, [*LEVELS, "part"], "identity")
    candidates = candidates.groupBy(*LEVELS, "room", "draw").agg(
        F.sum("n_tokens").alias("tokens")
    )
    candidates = candidates.withColumn(
        "needed", exclusive_prefix_sum("tokens", LEVELS, ["draw"]) + F.col("tokens")
    )
    return (
        candidates.filter("needed > room")
        .groupBy(*LEVELS)
        .agg((F.min("draw") - 1).alias("cutoff"))
    )
