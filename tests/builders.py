"""Builders for test records and small DataFrames. All tickers, companies and figures are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotelake import schemas
from quotelake.schemas import BAR_KEYS, MEASURE_KEYS, PRICE_FEED, PRICES, STATEMENT_FEED

RUN_AT = datetime(2024, 1, 31, 1, tzinfo=UTC)


def day(offset: int) -> date:
    return date(2023, 1, 1) + timedelta(days=int(offset))


def timestamp_at_minute(offset: float | None) -> datetime | None:
    return (
        None
        if offset is None
        else datetime(2024, 1, 30, tzinfo=UTC) + timedelta(minutes=offset)
    )


def money(value) -> Decimal:
    return Decimal(str(value)).quantize(Decimal("0.0001"))


def make_arrow_table(schema: str, records: list[dict]) -> pa.Table:
    """Build an Arrow table from a DDL schema and records, filling missing columns with nulls."""
    return pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(schema)))


def make_dataframe(schema: str, records: list[dict]) -> DataFrame:
    return SparkSession.active().createDataFrame(
        make_arrow_table(schema, records), schema
    )


def stock(stock_id: int, ticker: str, should_fetch: bool | None = True, **more) -> dict:
    base_fields = {
        "id": stock_id,
        "ticker": ticker,
        "company_name": f"{ticker} Holdings",
    }
    return base_fields | {"should_fetch": should_fetch} | more


def price(stock_id: int, day_offset: int, close=10, volume: int = 100, **more) -> dict:
    """Build a daily bar whose OHLC prices all equal `close` unless overridden."""
    bar = {name: money(more.pop(name, close)) for name in PRICES}
    return {
        "stock_id": stock_id,
        "price_date": day(day_offset),
        **bar,
        "volume": volume,
    } | more


def history(stock_id: int, closes, first_day: int = 0) -> list[dict]:
    return [
        price(stock_id, first_day + offset, close)
        for offset, close in enumerate(closes)
    ]


def write(
    write_id: int, at: float | None, stock_id: int, day_offset: int, close=10, **more
) -> dict:
    return price(
        stock_id,
        day_offset,
        close,
        write_id=write_id,
        extracted_at=timestamp_at_minute(at),
        **more,
    )


def statement(
    stock_id: int, ending: date, period_type: str = "Quarterly", **more
) -> dict:
    key = {
        "stock_id": stock_id,
        "fiscal_date_ending": ending,
        "period_type": period_type,
    }
    return key | {"reported_currency": "USD"} | more


def request(
    request_id: int,
    request_type: str,
    ticker: str,
    company_name: str | None = None,
    at=0,
) -> dict:
    return {
        "request_id": request_id,
        "request_type": request_type,
        "ticker": ticker,
        "company_name": company_name,
        "requested_at": timestamp_at_minute(at),
    }


def entry(close="11", **more) -> dict:
    """Build a daily price entry in the vendor's format. Pass `...` to omit a field."""
    fields = {
        "open_price": "10",
        "high_price": "12",
        "low_price": "9",
        "close_price": close,
    }
    fields = fields | {"volume": "5"} | more
    return {BAR_KEYS[name]: value for name, value in fields.items() if value is not ...}


def report(ending="2023-12-31", currency="USD", **more) -> dict:
    """Build a report with balanced totals in the vendor's format. Pass `...` to omit a field."""
    totals = dict(zip(schemas.TOTALS, ("100", "60", "40")))
    fields = {"fiscalDateEnding": ending, "reportedCurrency": currency} | totals | more
    return {
        MEASURE_KEYS.get(name, name): value
        for name, value in fields.items()
        if value is not ...
    }


def price_body(series, **more) -> str:
    return json.dumps(
        {"Meta Data": {"2. Symbol": "ACME"}, "Time Series (Daily)": series} | more
    )


def statement_body(annual=(), quarterly=(), **more) -> str:
    reports = {"annualReports": annual, "quarterlyReports": quarterly}
    return json.dumps({"symbol": "ACME"} | reports | more, indent=1)


def _infer_feed(body: str | None) -> str:
    return STATEMENT_FEED if "annualReports" in (body or "") else PRICE_FEED


def response(
    response_id: int, ticker: str, body: str | None, at=0, http_status=200, feed=None
) -> dict:
    return {
        "response_id": response_id,
        "api_called": feed or _infer_feed(body),
        "ticker": ticker,
        "http_status": http_status,
        "response_body": body,
        "received_at": timestamp_at_minute(at),
    }


def log_row(
    log_id: int, ticker: str, body: str = "{}", at=0, status="SUCCESS", feed=None
) -> dict:
    return {
        "id": log_id,
        "api_called": feed or _infer_feed(body),
        "ticker": ticker,
        "status": status,
        "response_json": body,
        "extracted_at": timestamp_at_minute(at),
    }


def stocks(*records: dict) -> DataFrame:
    return make_dataframe(schemas.STOCKS_SCHEMA, list(records))


def prices(*records: dict) -> DataFrame:
    return make_dataframe(schemas.DAILY_PRICES_SCHEMA, list(records))


def statements(*records: dict) -> DataFrame:
    return make_dataframe(schemas.STATEMENTS_SCHEMA, list(records))


def writes(*records: dict) -> DataFrame:
    return make_dataframe(schemas.PRICE_WRITES_SCHEMA, list(records))


def requests(*records: dict) -> DataFrame:
    return make_dataframe(schemas.REQUESTS_SCHEMA, list(records))


def responses(*records: dict) -> DataFrame:
    return make_dataframe(schemas.RESPONSES_SCHEMA, list(records))


def raw_log(*records: dict) -> DataFrame:
    return make_dataframe(schemas.RAW_LOG_SCHEMA, list(records))
