"""Test approximate, sampling and graph-based audits against exact counts and brute force."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from quotelake import schemas
from quotelake.audits import copies, queries, rejects, revisions, sql
from quotelake.plans.sql import QUARANTINED_RECORDS
from tests import builders as build
from tests.support import rows, run_sql, to_tuples

pytestmark = pytest.mark.usefixtures("spark")


def test_approx_distinct_counts_are_within_5_percent(spark, export):
    exact = sorted(to_tuples(run_sql(sql.EXACT_DAILY_CARDINALITY, export)))
    estimated = rows(queries.approx_distinct_writes(spark, export))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_duplicate_writes_change_only_row_count():
    writes = [
        build.write(1, 0, 1, 0),
        build.write(2, 1440, 1, 0),
        build.write(3, 1440, 1, 1),
        build.write(4, None, 2, 0),
    ]
    assert [
        row[1:]
        for row in rows(revisions.estimate_daily_cardinality(build.writes(*writes * 3)))
    ] == [
        (3, 1, 1, 1),
        (6, 1, 2, 2),
    ]


def test_sampled_rejects_belong_to_their_quarantine_group(spark, export):
    groups = defaultdict(set)
    for row in run_sql(QUARANTINED_RECORDS, export).to_pylist():
        groups[row["api_called"], row["reject_reason"]].add(
            (row["response_id"], row["entry_key"], row["ticker"])
        )
    sampled_rows = rows(queries.reject_review_sample(spark, export))
    assert [row[:4] for row in sampled_rows] == [
        (*group, i + 1, len(members))
        for group, members in sorted(groups.items())
        for i in range(min(len(members), 10))
    ]
    assert all(row[4:] in groups[row[:2]] for row in sampled_rows)
    assert len({row[4:] for row in sampled_rows}) == len(sampled_rows)


def test_sample_is_uniform_and_deterministic_per_seed():
    records = [
        {
            "api_called": "F",
            "reject_reason": str(group),
            "response_id": group,
            "entry_key": str(n),
        }
        for group in range(400)
        for n in range(20)
    ]
    quarantine_df = build.make_dataframe(schemas.QUARANTINE_SCHEMA, records)
    sample_df = rejects.sample_per_reason(quarantine_df, seed=1)
    reordered_df = build.make_dataframe(
        schemas.QUARANTINE_SCHEMA, records[::-1]
    ).repartition(7)
    assert rows(rejects.sample_per_reason(reordered_df, seed=1)) == rows(sample_df)
    assert rows(rejects.sample_per_reason(quarantine_df, seed=2)) != rows(sample_df)
    key_counts = Counter(rows(sample_df, "entry_key"))
    assert len(key_counts) == 20 and all(
        160 < count < 240 for count in key_counts.values()
    )


def brute_force_groups(bars: list[dict]) -> list[tuple]:
    bars_by_stock = defaultdict(set)
    for bar in bars:
        if bar["volume"] > 0:
            bars_by_stock[bar["stock_id"]].add(
                (bar["price_date"], *(bar[name] for name in schemas.BAR))
            )
    adjacency = defaultdict(set)
    for a, b in itertools.permutations(bars_by_stock, 2):
        if len(bars_by_stock[a] & bars_by_stock[b]) >= 20:
            adjacency[a].add(b)
    result = []
    for stock_id in sorted(adjacency):
        component = {stock_id}
        while (
            frontier := set().union(*(adjacency[node] for node in component))
            - component
        ):
            component |= frontier
        result.append(
            (stock_id, min(component), len(component), len(adjacency[stock_id]))
        )
    return result


@pytest.mark.parametrize("block_size", [1024, 5])
def test_duplicate_groups_match_brute_force(block_size):
    rng = random.Random(3)
    ids = iter(rng.sample(range(-100, 100), 100))

    def make_history(base_price: int, days, volume: int = 100) -> list[dict]:
        stock_id = next(ids)
        return [build.price(stock_id, day, base_price + day, volume) for day in days]

    histories = [
        *(make_history(1, range(30)) for _ in range(25)),
        *(make_history(1, rng.sample(range(40), 28)) for _ in range(20)),
        *(make_history(2, range(start, start + 40)) for start in range(0, 300, 20)),
        *(make_history(3, range(start, start + 39)) for start in range(0, 100, 20)),
        *(make_history(4, range(50), volume=0) for _ in range(3)),
    ]
    bars = sum(histories, [])
    actual = rows(
        copies.find_duplicate_groups(build.prices(*bars), block_size=block_size)
    )
    assert actual == brute_force_groups(bars)
    assert len({row[1] for row in actual}) == 2


def test_large_exact_duplicate_group_avoids_pairwise_comparison(spark):
    prices_df = spark.range(20_000 * 20).selectExpr(
        "id DIV 20 AS stock_id",
        "date_from_unix_date(CAST(id % 20 AS INT)) AS price_date",
        *(f"CAST(5 AS {schemas.PRICE_TYPE}) AS {name}" for name in schemas.PRICES),
        "1L AS volume",
    )
    summary_df = (
        copies.find_duplicate_groups(prices_df)
        .groupBy("group_id", "group_size", "direct_links")
        .count()
    )
    assert rows(summary_df) == [(0, 20_000, 19_999, 20_000)]
