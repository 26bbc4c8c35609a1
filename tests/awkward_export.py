"""Generate a small synthetic export with ties, nulls, duplicates, extreme values and one hot key.

The malformed response bodies are also synthetic.
"""

import json
import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from quotelake.schemas import MEASURES, PRICE_FEED, PRICES, STATEMENT_FEED
from quotelake.sources.exports import TABLE_SCHEMAS
from tests import builders as build

IDS = (1, -7, 0, 2**53 + 1, 2**53 + 2, 40, 41, 42, 43, 44, 45, 46, 47, 48)
TICKERS = (
    "HOT",
    "0700",
    "A/B",
    "ÅB",
    "^X",
    " PAD",
    "A+B%",
    "",
    "TOOLONGTICKER",
    *"JKLMN",
)
_INPUT_TICKERS = (*TICKERS, "hot", "åb", "new", "New ", "x,y=z")
_MINUTE_OFFSETS = (
    None,
    None,
    0,
    0,
    30,
    60,
    60.01,
    1440,
    1440.01,
    -18660,
    -41760,
    -41760.01,
    -50000,
)
_EDGE_CASE_PRICES = (
    "0",
    "-1",
    "NaN",
    "",
    None,
    True,
    " 9.5 ",
    "1e1",
    "0.00004",
    "100000000",
    9.25,
    ...,
)
_EDGE_CASE_COUNTS = (
    "0",
    "-3",
    "12.0",
    "12.5",
    "None",
    "none",
    None,
    7,
    " +8 ",
    str(2**63),
    ...,
)


def write_export(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all eight tables as Parquet. Any table missing from `tables` is written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            build.make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    return {
        "dim_stocks": [
            rng.stock(*id_and_ticker) for id_and_ticker in zip(IDS, TICKERS)
        ],
        "fact_daily_prices": rng.histories(),
        "fact_balance_sheets": rng.stored_statements(),
        "vendor_responses": rng.with_repeats(
            [rng.response(i) for i in range(140, 260)]
        ),
        "bronze_api_responses": [rng.log_row(i) for i in range(-5, 150)],
        "staged_prices": rng.with_repeats(
            [rng.price_write(2**60 + i) for i in range(400)]
        ),
        "staged_balance_sheets": rng.with_repeats(
            [rng.statement_write(i) for i in range(90)]
        ),
        "watchlist_requests": rng.with_repeats(
            [rng.request(i) for i in range(-9, 110)]
        ),
    }


class _RandomDataGenerator(random.Random):
    def mostly(self, default, alternatives, probability: float = 0.12):
        return self.choice(alternatives) if self.random() < probability else default

    def with_repeats(self, records: list[dict]) -> list[dict]:
        with_duplicates = records + self.sample(records, len(records) // 8)
        self.shuffle(with_duplicates)
        return with_duplicates

    def ticker(self) -> str:
        return self.mostly("HOT", _INPUT_TICKERS, 0.65)

    def time(self) -> float | None:
        return self.mostly(self.randrange(-100, 2000, 5), _MINUTE_OFFSETS, 0.5)

    def stock(self, stock_id: int, ticker: str) -> dict:
        timestamp_cols = (
            "last_price_sync_at",
            "last_balance_sheet_sync_at",
            "created_at",
        )
        timestamps = {
            name: build.timestamp_at_minute(
                self.choice((None, -0.01, 0, 1439.99, 1440, 9999))
            )
            for name in timestamp_cols
        }
        return build.stock(
            stock_id, ticker, self.mostly(True, (False, None), 0.25), **timestamps
        )

    def bar(self, stock_id: int, day_offset: int, close, **overrides) -> dict:
        other_prices = {
            name: self.mostly(close, (0, 3, 10, 30, 2.675, 0.125))
            for name in PRICES[:3]
        }
        volume = self.mostly(100, (0, 7, -1, 2**63 - 1))
        return build.price(
            stock_id, day_offset, close, volume, **other_prices, **overrides
        )

    def histories(self) -> list[dict]:
        bars = []
        for stock_id, num_days in zip(IDS, (520, 300, 260, 130, 90, 21, 2, 1)):
            price_level = 40
            for day_offset in sorted(
                self.sample(range(394 - 2 * num_days, 395), num_days)
            ):
                price_level = max(price_level + self.choice((-2, -1, 0, 0, 1, 2)), 1)
                close = self.mostly(price_level / 4, (0, -1, 0.0001, 30), 0.01)
                bars.append(self.bar(stock_id, day_offset, close))
        copied_bars = [
            bar | {"stock_id": stock_id}
            for stock_id, source_bars in zip(
                IDS[8:], (bars[400:470], bars[400:470], bars[455:500])
            )
            for bar in source_bars
        ]
        return (
            bars
            + copied_bars
            + build.history(IDS[11], [5] * 230, 160)
            + build.history(IDS[12], [0, 0])
        )

    def statement(self, stock_id: int, **overrides) -> dict:
        period_ends = (
            date(2022, 12, 31),
            date(2022, 12, 30),
            date(2023, 12, 31),
            date(2023, 6, 30),
        )
        amounts = {
            name: self.mostly(2, (None, 0, -1, 4, 2**63 - 1), 0.3) for name in MEASURES
        }
        period_type = self.choice(
            ("Annual", "Annual", "Quarterly", "Quarterly", "annual", "x" * 21)
        )
        return (
            build.statement(stock_id, self.choice(period_ends), period_type, **amounts)
            | overrides
        )

    def stored_statements(self) -> list[dict]:
        samples = (
            self.statement(
                self.choice(IDS), reported_currency=self.mostly("USD", (None, "usd"))
            )
            for _ in range(160)
        )
        return list(
            {
                (s["stock_id"], s["fiscal_date_ending"], s["period_type"]): s
                for s in samples
            }.values()
        )

    def price_write(self, write_id: int) -> dict:
        key = self.mostly(
            (1, 394),
            [(self.choice((*IDS, 999)), self.choice((-400, 5, 392, 393, 394, 395)))],
            0.65,
        )
        close = self.choice((10, 10, 10, 10.5, 9.5, 0, 10.4999))
        return self.bar(
            *key,
            close,
            write_id=write_id,
            extracted_at=build.timestamp_at_minute(self.time()),
        )

    def statement_write(self, write_id: int) -> dict:
        hot_key = {
            "stock_id": 1,
            "fiscal_date_ending": date(2023, 12, 31),
            "period_type": "Annual",
        }
        return self.statement(
            self.choice((*IDS, 999)),
            write_id=write_id,
            extracted_at=build.timestamp_at_minute(self.time()),
            reported_currency=self.mostly("USD", ("EUR", "USD (thousands)")),
        ) | self.mostly({}, [hot_key], 0.35)

    def request(self, request_id: int) -> dict:
        request_type = self.mostly(
            self.choice(("track", "track", "untrack")), ("purge", "TRACK"), 0.08
        )
        company_name = self.mostly(f"Name {request_id}", (None, "", "n" * 256), 0.3)
        return build.request(
            request_id, request_type, self.ticker(), company_name, self.time()
        )

    def entry(self):
        raw_prices = {
            name: self.mostly(default, _EDGE_CASE_PRICES, 0.06)
            for name, default in zip(PRICES, ("10", "12", "9"))
        }
        entry = build.entry(
            self.choice(("11", "11.00005")),
            volume=self.mostly("5", _EDGE_CASE_COUNTS),
            **raw_prices,
        )
        return self.mostly(entry, (None, "halted", [1], {}, json.dumps(build.entry())))

    def report(self):
        measures = {
            name: self.choice(_EDGE_CASE_COUNTS)
            for name in self.sample(MEASURES, self.choice((0, 1, 2)))
        }
        report = build.report(
            self.mostly(
                self.choice(("2023-12-31", "2023-06-30", "2021-03-31")),
                ("None", "2023-2-3", ...),
            ),
            self.mostly("USD", ("None", "", "USD (thousands)", ...)),
            treasuryStock=self.choice(_EDGE_CASE_COUNTS),
            **measures,
        )
        return self.mostly(report, (None, "withdrawn", json.dumps(build.report())))

    def body(self, feed: str) -> str:
        extra_fields = self.mostly(
            {},
            ({"Note": None}, {"Information": "Slow down."}, {"note": {"Note": 1}}),
            0.25,
        )
        symbol = self.choice(("hot", "HOT ", 700, None, ["A"]))
        if feed == STATEMENT_FEED:
            report_arrays = (
                self.mostly(
                    [self.report() for _ in range(3)], (None, "none", {"a": {}})
                )
                for _ in "aq"
            )
            return build.statement_body(*report_arrays, symbol=symbol, **extra_fields)
        dates = (
            "2024-01-31",
            "2024-01-30",
            "2024-01-29",
            "2024-01-22",
            "2019-05-05",
            "2023-02-30",
            "1/2/2024",
        )
        series = {key: self.entry() for key in self.sample(dates, self.randrange(5))}
        metadata = {"Meta Data": self.mostly({"2. Symbol": symbol}, ("none", None))}
        return build.price_body(
            self.mostly(series, (None, [build.entry()], "")), **metadata, **extra_fields
        )

    def feed(self) -> str:
        return self.mostly(
            self.choice((PRICE_FEED, PRICE_FEED, STATEMENT_FEED)),
            ("OTHER/FEED", ""),
            0.06,
        )

    def response(self, response_id: int) -> dict:
        feed = self.feed()
        body = self.body(feed)
        body = self.mostly(
            body, (None, "", "[]", "<html>", body[:-9], body + "x", f"[{body}]")
        )
        status = self.mostly(200, (None, 199, 204, 299, 300, 503))
        return build.response(
            response_id, self.ticker(), body, self.time(), status, feed
        )

    def log_row(self, log_id: int) -> dict:
        feed = self.feed()
        body = self.mostly(
            self.body(feed), ("{}", "{}", '"é"', "null", f"[{self.body(feed)}]"), 0.3
        )
        status = self.mostly("SUCCESS", ("ERROR", "ERROR", "ERROR", "PENDING"), 0.4)
        return build.log_row(log_id, self.ticker(), body, self.time(), status, feed)
