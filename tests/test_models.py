"""Check the models against reference implementations and evaluate them on held-out data."""

import math
import random
from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from quotelake import schemas
from quotelake.models import bad_ticks, clusters, large_moves, volatility, volume
from quotelake.sources.exports import read_table
from tests import markets
from tests import builders as build
from tests.support import assert_same_rows, rows

pytestmark = pytest.mark.usefixtures("spark")

CUTOFF = date(2023, 11, 1)


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == k] - points[labels == k].mean(0)) ** 2).sum()
        for k in set(labels)
    )


def fit_reference_k_means(points: np.ndarray, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = rng.choice(points, 1)
    while len(centroids) < 5:
        sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sq_distances / sq_distances.sum())]
        )
    for _ in range(100):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array([points[labels == k].mean(axis=0) for k in set(labels)])
    return labels


def test_clusters_are_compact_and_deterministic(store, market):
    actual = rows(clusters.cluster(store, clusters.build_stock_profiles(market)))
    returns = {
        s: list(r.values())
        for s, r in markets.returns_by_stock(market, 0.2).items()
        if len(r) >= 20
    }
    assert_same_rows(
        [row[:3] for row in actual],
        [(s, np.mean(r), np.std(r, ddof=1)) for s, r in returns.items()],
    )

    points, labels = np.array([row[1:4] for row in actual]), np.array(
        [row[4] for row in actual]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    best_wcss = min(
        within_cluster_sum_of_squares(points, fit_reference_k_means(points, seed))
        for seed in range(10)
    )
    assert within_cluster_sum_of_squares(points, labels) <= 1.25 * best_wcss
    cluster_ids = sorted(
        min(row[0] for row in actual if row[4] == label) for label in set(labels)
    )
    centroids = store.table("models/cluster_centres", "cluster_id bigint").read()
    assert len(cluster_ids) == 5 and cluster_ids == sorted(set(labels)) == [
        label for (label,) in rows(centroids)
    ]
    assert_same_rows(
        rows(
            clusters.cluster(
                store, clusters.build_stock_profiles(market.repartition(5))
            )
        ),
        actual,
    )


@pytest.mark.parametrize("distinct", [0, 1, 2, 5])
def test_cluster_count_never_exceeds_distinct_profile_count(store, distinct):
    bars = [
        bar
        for n in range(3 * distinct)
        for bar in build.history(n, [1 + n % distinct] * 21)
    ]
    actual = rows(
        clusters.cluster(store, clusters.build_stock_profiles(build.prices(*bars))),
        "stock_id",
        "cluster_id",
    )
    assert actual == [(n, n % distinct) for n in range(3 * distinct)]


def brute_force_forecasts(prices, cutoff: date) -> list[tuple]:
    histories = defaultdict(list)
    for stock_id, day, daily_volume in rows(
        prices.filter("volume >= 0"), "stock_id", "price_date", "volume"
    ):
        histories[stock_id].append((day, math.log1p(daily_volume)))
    train_rows, test_rows = [], []
    for stock_id, history in histories.items():
        y = [value for _, value in history]
        for n in range(20, len(y)):
            features = [1, y[n - 1], np.mean(y[n - 5 : n]), np.mean(y[n - 20 : n])]
            (train_rows if history[n][0] < cutoff else test_rows).append(
                (stock_id, *history[n], features)
            )
    weights = np.linalg.lstsq(
        [row[3] for row in train_rows], [row[2] for row in train_rows], rcond=1e-10
    )[0]
    return [(*row[:3], float(weights @ row[3])) for row in test_rows]


def test_volume_forecast_matches_least_squares_fit(store, market):
    assert_same_rows(
        rows(volume.backtest(store, market, CUTOFF)),
        brute_force_forecasts(market, CUTOFF),
    )
    report = (
        store.table("models/volume_report", "rmse double, baseline_rmse double")
        .read()
        .first()
    )
    assert report.rmse < report.baseline_rmse


@pytest.mark.parametrize(
    "early_volume", [lambda n: 500, lambda n: 500 + 90 * (n % 2), lambda n: 0]
)
def test_rank_deficient_volume_fit_uses_minimum_norm_solution(store, early_volume):
    volumes = [early_volume(n) if n < 40 else n**3 for n in range(50)]
    prices = build.prices(
        *(build.price(1, n, volume=v) for n, v in enumerate(volumes)),
        build.price(1, 50, volume=-1)
    )
    cutoff = build.day(40)
    assert_same_rows(
        rows(volume.backtest(store, prices, cutoff)),
        brute_force_forecasts(prices, cutoff),
    )


def test_empty_training_set_gives_null_forecasts_and_probability_of_one_half(store):
    prices = build.prices(*build.history(1, [5] * 22))
    assert (
        rows(volume.backtest(store, prices, build.day(0)), "predicted") == [(None,)] * 2
    )
    assert rows(large_moves.backtest(store, prices, build.day(0)), "probability") == [
        (0.5,)
    ]


def roc_area(scores, labels) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def test_large_move_model_rivals_baseline_auc_and_improves_brier_score(store, market):
    train_labels, holdout = [], {}
    for stock_id, returns_by_day in markets.returns_by_stock(market).items():
        abs_returns = np.abs(list(returns_by_day.values()))
        for n, day in list(enumerate(returns_by_day))[20:]:
            if day < CUTOFF:
                train_labels.append(abs_returns[n] >= 0.03)
            else:
                holdout[stock_id, day] = (
                    abs_returns[n] >= 0.03,
                    abs_returns[n - 20 : n].mean(),
                )
    actual = rows(large_moves.backtest(store, market, CUTOFF))
    assert [row[:3] for row in actual] == [
        (*key, holdout[key][0]) for key in sorted(holdout)
    ]

    labels = np.array([row[2] for row in actual])
    probabilities = np.array([row[3] for row in actual])
    baseline_scores = [holdout[row[:2]][1] for row in actual]
    model_metrics = roc_area(probabilities, labels), np.mean(
        (probabilities - labels) ** 2
    )
    baseline_metrics = roc_area(baseline_scores, labels), np.mean(
        (np.mean(train_labels) - labels) ** 2
    )
    assert (
        model_metrics[0] >= baseline_metrics[0] - 0.02
        and model_metrics[1] < baseline_metrics[1]
    )
    report = store.table(
        "models/large_moves_report",
        "predictor string, roc_area double, squared_error double",
    )
    assert [row[1:] for row in rows(report.read())] == [
        pytest.approx(m, abs=1e-3) for m in (baseline_metrics, model_metrics)
    ]


def test_large_move_probability_has_no_same_day_leakage(store):
    history = markets.random_market(6, 80)
    probabilities = [
        rows(
            large_moves.backtest(
                store, build.prices(*history, build.price(0, 80, close)), build.day(80)
            ),
            "probability",
        )
        for close in (1, 500)
    ]
    assert_same_rows(*probabilities)


def reference_garch(returns: np.ndarray, alpha, beta):
    long_run_variance = variance = np.mean(returns**2)
    log_likelihood = 0.0
    for daily_return in returns:
        log_likelihood = log_likelihood - 0.5 * (
            np.log(variance) + daily_return**2 / variance
        )
        variance = (
            (1 - alpha - beta) * long_run_variance
            + alpha * daily_return**2
            + beta * variance
        )
    return log_likelihood, np.sqrt(variance)


def test_garch_likelihood_matches_or_exceeds_grid_search(market):
    series = {
        s: np.array(list(r.values()))
        for s, r in markets.returns_by_stock(market, 0.2).items()
    }
    grid = np.array([(a, b) for a in range(20) for b in range(20 - a)]).T * 0.05
    fits = rows(volatility.fit_garch(market))
    assert [fit[0] for fit in fits] == sorted(
        s for s, r in series.items() if len(r) >= 100 and r.any()
    )
    for stock_id, num_observations, long_run_variance, alpha, beta, *estimates in fits:
        returns = series[stock_id]
        assert (num_observations, long_run_variance) == (
            len(returns),
            pytest.approx(np.mean(returns**2)),
        )
        assert alpha >= 0 and beta >= 0 and alpha + beta <= 0.999
        assert estimates == pytest.approx(
            reference_garch(returns, alpha, beta), rel=1e-9
        )
        assert estimates[0] >= reference_garch(returns, *grid)[0].max() - 1e-6


def test_detects_bad_ticks_injected_into_held_out_bars(spark, store, export):
    prices = read_table(spark, export, "fact_daily_prices")
    train_df = prices.filter("price_date < '2024-01-15'")
    clean_bars = prices.filter(
        """price_date BETWEEN '2024-01-15' AND '2024-01-19' AND low_price > 0.1
           AND high_price < 1.5 * low_price"""
    ).collect()
    # Synthetic errors: misplaced decimal points and price spikes.
    corruptions = {
        "high": lambda bar: {"high_price": bar.high_price * 3},
        "low": lambda bar: {"low_price": build.money(bar.low_price / 10)},
        "level": lambda bar: {name: bar[name] * 10 for name in schemas.PRICES},
        "non_positive": lambda bar: {"open_price": build.money(0)},
        None: lambda bar: {},
    }
    cases = [
        (reason, bar.asDict() | corrupt(bar))
        for reason, corrupt in corruptions.items()
        for bar in clean_bars
    ]
    writes = [bar | {"write_id": n} for n, (_, bar) in enumerate(cases)]
    bad_ticks.train(store, train_df)
    scored = rows(
        bad_ticks.score(store, build.writes(*writes, writes[0]), train_df),
        "write_id",
        "if(is_suspect, reason, NULL)",
    )
    assert len(scored) == len(cases)
    for reason in corruptions:
        assert (
            np.mean(
                [
                    predicted == reason
                    for n, predicted in scored
                    if cases[n][0] == reason
                ]
            )
            > 0.97
        )


def test_scores_writes_without_price_history(store):
    bad_ticks.train(store, build.prices())
    writes = build.writes(
        build.write(1, None, 7, 0), build.write(2, 0, 7, 0, high_price=90)
    )
    assert rows(
        bad_ticks.score(store, writes, build.prices()), "write_id", "is_suspect"
    ) == [
        (1, False),
        (2, True),
    ]


def test_bad_tick_score_does_not_saturate_for_extreme_outliers(store):
    bad_ticks.train(store, build.prices())
    # Synthetic price spikes.
    writes = [build.write(n, 0, 7, 0, "0.0001", high_price=10**n) for n in (6, 7)]
    (_, smaller_spike_score), (_, larger_spike_score) = rows(
        bad_ticks.score(store, build.writes(*writes), build.prices()),
        "write_id",
        "score",
    )
    assert bad_ticks.NON_POSITIVE_SCORE < smaller_spike_score < larger_spike_score
