"""Filter URLs by the likelihood ratio of two character n-gram models, using only DataFrame functions.

One Markov model is trained on allowed URLs and one on blocked URLs. Each interpolates observed
contexts of all lengths with Witten-Bell smoothing, so its effective order depends on the data. Both
are stored as tables that grow with the training set and are never collected to the driver.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.frames import (
    Workspace,
    ascii_lower,
    lookup_join,
    pack_columns,
    salted_join,
)
from quotelake.llm.urls import (
    ALLOW,
    BLOCK,
    longest_matching_rule,
    extract_host,
    extract_path,
)

_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_FOLDS = 5
_MIN_VARIANCE = 1e-4

# Log-likelihoods are summed as integer multiples of this unit, so the result is independent of row order.
_UNIT = 1e-9


@dataclass(frozen=True)
class UrlModel:
    """N-gram counts for both classes, and a linear calibration from score to log-odds of being blocked."""

    grams: DataFrame
    contexts: DataFrame
    order: int
    threshold: float = 0.0
    slope: float = 1.0

    def probability(self, score: Column) -> Column:
        return 1 / (1 + F.exp(self.slope * (self.threshold - score)))


def fit_url_model(examples: DataFrame, order: int = 4) -> UrlModel:
    """Fit a model on the distinct (`url`, `verdict`) examples, with contexts of up to `order` characters.

    A fifth of the URLs is held out of training to calibrate the score, assuming equal class priors
    and normally distributed scores with a shared variance. If the holdout set doesn't separate the
    classes, the raw score is used as the log-odds. If either class has no examples, the probability is
    always 0.5. Rows with a verdict other than `allow` or `block`, including null, are ignored.
    """
    spark = examples.sparkSession
    model_workspace = Workspace(spark, "url-model")
    with Workspace(spark, "url-examples") as workspace:
        labelled = examples.filter(F.col("verdict").isin(ALLOW, BLOCK))
        labelled = workspace.keep(
            labelled.select(
                _normalize_url(F.col("url")).alias("text"), "verdict"
            ).distinct()
        )
        is_holdout = F.pmod(F.xxhash64("text"), F.lit(_FOLDS)) == 0
        ngrams = model_workspace.keep(
            _count_ngrams(labelled.filter(~is_holdout), order)
        )
        model = UrlModel(ngrams, model_workspace.keep(_count_contexts(ngrams)), order)
        if not all(ngrams.agg(F.sum(ALLOW), F.sum(BLOCK)).first()):
            return replace(model, slope=0.0)
        holdout = labelled.filter(is_holdout).withColumn("url_key", _hash_key("text"))
        return _calibrate(
            model, holdout.join(_scores(holdout, model, workspace), "url_key")
        )


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    model: UrlModel | None = None,
    block_above: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, the matching `rule` and its `verdict`, falling back to the model's prediction.

    Also adds `score`, the per-character log-likelihood ratio (blocked vs. allowed) of the full `url`,
    and the calibrated `block_probability`. The model blocks only if that probability is strictly
    greater than `block_above`. If no `model` is given, one is fitted on the pages that match a rule.

    A null URL is scored as an empty string. Null URLs and URLs without `://` have an empty host and path.
    Duplicate rows are preserved in the output, but URLs are deduplicated for training.
    """
    output_cols = ["host", "path", "rule", "verdict", "score", "block_probability"]
    url = F.col("url")
    parsed = pages.select(
        pack_columns(pages, *output_cols),
        url,
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    with_rules = parsed.withColumn(
        "fitting", longest_matching_rule(F.col("host"), F.col("path"), rules)
    )
    model = model or fit_url_model(with_rules.select("url", "fitting.verdict"))

    with_rules = with_rules.withColumn("text", _normalize_url(url)).withColumn(
        "url_key", _hash_key("text")
    )
    with Workspace(pages.sparkSession, "url-grams") as workspace:
        scores = Workspace(pages.sparkSession, "url-scores").keep(
            _scores(with_rules, model, workspace)
        )
    scored = salted_join(with_rules, scores, ["url_key"], F.col("row").cast("string"))
    scored = scored.withColumn("block_probability", model.probability(F.col("score")))
    prediction = F.when(F.col("block_probability") > block_above, BLOCK).otherwise(
        ALLOW
    )
    classified = scored.withColumns(
        {
            "rule": F.col("fitting.rule"),
            "verdict": F.coalesce("fitting.verdict", prediction),
        }
    )
    return classified.select("row.*", *output_cols)


def _normalize_url(url: Column) -> Column:
    return ascii_lower(F.coalesce(url, F.lit("")))


def _hash_key(text_col: str) -> Column:
    return F.substring(F.unhex(F.sha2(text_col, 256)), 1, 16)


def _explode_longest_ngrams(order: int) -> Column:
    """Emit one n-gram for each character of `text` and the end marker, with `order` preceding characters."""
    padded = F.concat(F.lit(_START * order), "text", F.lit(_END))
    return F.explode(
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."))
    )


def _explode_suffixes(ngram_col: str, order: int) -> Column:
    return F.explode(
        F.array(
            *(F.substring(ngram_col, -length, length) for length in range(1, order + 2))
        )
    )


def _ngram_context() -> Column:
    return F.expr("left(gram, length(gram) - 1) AS context")


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    longest_ngrams = examples.select(
        "verdict", _explode_longest_ngrams(order).alias("longest")
    ).groupBy("longest")
    longest_ngrams = longest_ngrams.agg(
        *(
            F.count_if(F.col("verdict") == label).alias(label)
            for label in (ALLOW, BLOCK)
        )
    )
    ngrams = longest_ngrams.select(
        _explode_suffixes("longest", order).alias("gram"), ALLOW, BLOCK
    )
    return ngrams.groupBy("gram").agg(
        *(F.sum(label).alias(label) for label in (ALLOW, BLOCK))
    )


def _count_contexts(ngrams: DataFrame) -> DataFrame:
    return ngrams.groupBy(_ngram_context()).agg(
        *(F.sum(label).alias(f"{label}_total") for label in (ALLOW, BLOCK)),
        *(
            F.count_if(F.col(label) > 0).alias(f"{label}_kinds")
            for label in (ALLOW, BLOCK)
        ),
    )


def _log_probability(label: str) -> Column:
    """Return an n-gram's smoothed log-probability for the class `label`.

    Interpolates the counts in `evidence` from the shortest context to the longest observed for the class.
    """

    def interpolate(lower_order_prob: Column, counts: Column) -> Column:
        total = counts[f"{label}_total"]
        n_distinct = counts[f"{label}_kinds"]
        smoothed = (
            F.coalesce(counts[label], F.lit(0)) + n_distinct * lower_order_prob
        ) / (total + n_distinct)
        return F.when(total > 0, smoothed).otherwise(lower_order_prob)

    return F.log(F.aggregate("evidence", F.lit(_UNSEEN_CHAR_PROBABILITY), interpolate))


def _scores(urls: DataFrame, model: UrlModel, workspace: Workspace) -> DataFrame:
    """Compute the `score` of each distinct `url_key`, evaluating the models once per distinct n-gram."""
    distinct_urls = workspace.keep(urls.select("url_key", "text").distinct())
    url_ngrams = distinct_urls.select(
        "url_key", _explode_longest_ngrams(model.order).alias("longest")
    )

    distinct_ngrams = url_ngrams.select("longest").distinct()
    suffixes = distinct_ngrams.select(
        "longest", _explode_suffixes("longest", model.order).alias("gram")
    )
    suffixes = lookup_join(
        suffixes.select("*", _ngram_context()),
        model.contexts,
        ["context"],
        "longest",
        "left",
    )
    suffixes = lookup_join(suffixes, model.grams, ["gram"], "longest", "left")
    count_cols = [
        f"{label}{suffix}"
        for label in (ALLOW, BLOCK)
        for suffix in ("", "_total", "_kinds")
    ]
    suffix_counts = F.sort_array(
        F.collect_list(F.struct(F.length("gram"), *count_cols))
    ).alias("evidence")
    log_ratio = F.round(
        (_log_probability(BLOCK) - _log_probability(ALLOW)) / _UNIT
    ).cast("long")
    log_ratios = workspace.keep(
        suffixes.groupBy("longest")
        .agg(suffix_counts)
        .select("longest", log_ratio.alias("ratio"))
    )

    scored_ngrams = lookup_join(url_ngrams, log_ratios, ["longest"], "url_key")
    return scored_ngrams.groupBy("url_key").agg(
        (F.sum("ratio") * _UNIT / F.count("*")).alias("score")
    )


def _calibrate(model: UrlModel, scored: DataFrame) -> UrlModel:
    moments = scored.groupBy("verdict").agg(F.avg("score"), F.var_pop("score"))
    class_stats = {
        verdict: (round(mean, 9), round(variance, 9))
        for verdict, mean, variance in moments.collect()
    }
    if len(class_stats) < 2 or class_stats[BLOCK][0] <= class_stats[ALLOW][0]:
        return model
    (allow_mean, allow_variance), (block_mean, block_variance) = (
        class_stats[ALLOW],
        class_stats[BLOCK],
    )
    variance = max((allow_variance + block_variance) / 2, _MIN_VARIANCE)
    return replace(
        model,
        threshold=(allow_mean + block_mean) / 2,
        slope=(block_mean - allow_mean) / variance,
    )
