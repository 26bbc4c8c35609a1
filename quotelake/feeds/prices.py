"""Parse daily price responses into one typed, validated record per date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions import casts
from quotelake.functions.documents import strip_markers, parse_document, with_fields
from quotelake.operators.execution import with_columns_no_pushdown
from quotelake.schemas import (
    BAR,
    BAR_KEYS,
    PRICE_FEED,
    PRICE_SERIES_KEY,
    PRICE_TYPE,
    PRICES,
)


def parse_price_series(payload: Column) -> Column:
    """Return a map of date key to raw entry text, or null if the series is missing or not an object."""
    return parse_document(payload, f"`{PRICE_SERIES_KEY}` map<string,string>")[
        PRICE_SERIES_KEY
    ]


def flatten_entries(calls: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode each successful price call into one row per date key, with `raw_date` and `raw_record`.

    `raw_record` still contains the parser's markers. Duplicate keys keep their last value. With
    `keep_empty`, a call with no entries produces one row with a null `raw_date`.
    """
    passthrough_cols = [name for name in calls.columns if name != "response_json"]
    series = parse_price_series(
        F.expr("CASE WHEN status = 'SUCCESS' THEN response_json END")
    )
    is_last_occurrence = (
        "NOT array_contains(slice(dates, position + 2, size(dates)), entry.key)"
    )
    deduped_entries = f"""if(size(array_distinct(dates)) = size(dates), map_entries(series),
                     filter(map_entries(series), (entry, position) -> {is_last_occurrence}))"""
    parsed = with_columns_no_pushdown(
        calls.filter(f"api_called = '{PRICE_FEED}'"), series.alias("series")
    )
    exploded = parsed.selectExpr("*", "map_keys(series) AS dates").selectExpr(
        *passthrough_cols,
        f"{'inline_outer' if keep_empty else 'inline'}({deduped_entries}) AS (raw_date, raw_record)",
    )
    return exploded.withColumn("raw_date", F.expr(strip_markers("raw_date")))


def with_raw_fields(entries: DataFrame) -> DataFrame:
    """Extract the OHLCV fields into raw string columns such as `raw_open_price`."""
    field_mapping = {f"raw_{name}": key for name, key in BAR_KEYS.items()}
    return with_fields(entries, "raw_record", field_mapping)


def cast_entries(entries: DataFrame) -> DataFrame:
    """Add typed `price_date`, price (18 decimal places) and `volume` columns, null if the cast fails.

    `well_typed` is true when all six raw values are well-formed, even if they overflow their type.
    """
    typed = with_columns_no_pushdown(
        with_raw_fields(entries),
        f"{casts.parse_iso_date('raw_date')} AS price_date",
        *(f"{casts.parse_decimal(f'raw_{name}')} AS {name}" for name in PRICES),
        f"{casts.parse_integer('raw_volume')} AS volume",
    )
    format_checks = [
        "price_date IS NOT NULL",
        *(
            f"({name} IS NOT NULL OR {casts.is_number(f'raw_{name}')})"
            for name in PRICES
        ),
        f"(volume IS NOT NULL OR {casts.is_integer('raw_volume')})",
    ]
    return typed.selectExpr(
        "*", f"({' AND '.join(format_checks)}) IS TRUE AS well_typed"
    )


def build_price_records(calls: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Validate each entry and return its typed values, or nulls and the first rule it fails.

    Validation uses unrounded prices, so 0.00004 passes and is stored as 0.0000. Open and close are
    allowed to fall outside the day's low-high range.
    """
    entries = flatten_entries(calls, keep_empty)
    rounded_prices = ", ".join(
        f"try_cast({name} AS {PRICE_TYPE}) AS {name}" for name in PRICES
    )
    typed = with_columns_no_pushdown(
        cast_entries(entries), f"struct(price_date, {rounded_prices}, volume) AS bar"
    )
    # Values that overflow the cast are compared as the nearest double instead.
    as_double = {name: f"try_cast(raw_{name} AS DOUBLE)" for name in BAR}
    any_non_positive = " OR ".join(
        f"coalesce({name} <= 0, {as_double[name]} < 0)" for name in PRICES
    )
    any_overflow = " OR ".join(f"bar.{name} IS NULL" for name in BAR)
    validated = with_columns_no_pushdown(
        typed,
        f"""CASE WHEN NOT well_typed THEN 'invalid_type'
                 WHEN {any_non_positive} THEN 'non_positive_price'
                 WHEN coalesce(volume < 0, {as_double["volume"]} < 0) THEN 'negative_volume'
                 WHEN coalesce(low_price > high_price, {as_double["low_price"]} > {as_double["high_price"]})
                     THEN 'low_above_high'
                 WHEN {any_overflow} THEN 'out_of_range'
            END AS reject_reason""",
    )
    value_cols = ("price_date", *BAR)
    return validated.selectExpr(
        *(name for name in entries.columns if name != "raw_record"),
        "raw_date AS entry_key",
        "CAST(NULL AS STRING) AS period_type",
        *(
            f"if(reject_reason IS NULL, bar.{name}, NULL) AS {name}"
            for name in value_cols
        ),
        "reject_reason",
        f"if(reject_reason IS NULL, NULL, coalesce({strip_markers('raw_record')}, 'null')) AS raw_record",
    )
