"""Parse the balance-sheet feed into one typed, validated record per annual or quarterly report."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions import casts
from quotelake.functions.documents import strip_markers, parse_document, with_fields
from quotelake.operators.execution import with_columns_no_pushdown
from quotelake.schemas import (
    MAX_LENGTHS,
    MEASURE_KEYS,
    MEASURES,
    NULL_SENTINEL,
    REPORT_ARRAY_KEYS,
    REPORT_HEADER_KEYS,
    STATEMENT_FEED,
    TOTALS,
)


def parse_report_arrays(body: Column) -> Column:
    """Parse the body into a struct of raw report arrays. A field is null if missing or not an array."""
    return parse_document(
        body, ", ".join(f"{key} array<string>" for key in REPORT_ARRAY_KEYS.values())
    )


def flatten_reports(calls: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode each successful statement call into one row per report.

    Adds `period_type`, a zero-based `report_index` and `raw_record`, which still contains parser
    markers. With `keep_empty`, a call with no reports produces one row with a null `period_type`.
    """
    passthrough_columns = [name for name in calls.columns if name != "response_json"]
    arrays = parse_report_arrays(
        F.expr("CASE WHEN status = 'SUCCESS' THEN response_json END")
    )
    tagged_reports = ", ".join(
        f"""transform(coalesce(arrays.{key}, array()), (report, position) ->
            struct('{period}' AS period_type, position AS report_index, report AS raw_record))"""
        for period, key in REPORT_ARRAY_KEYS.items()
    )
    parsed = with_columns_no_pushdown(
        calls.filter(f"api_called = '{STATEMENT_FEED}'"), arrays.alias("arrays")
    )
    return parsed.selectExpr(
        *passthrough_columns,
        f"{'inline_outer' if keep_empty else 'inline'}(concat({tagged_reports}))",
    )


def normalize_reports(
    reports: DataFrame, added: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename and cast the fields of each report, treating "None" as null.

    Adds each field's raw string as `raw_<column>`, the date, the currency and an `amounts` array of
    the measures in schema order. `well_typed` is true when the date and currency are present and
    every non-null measure is an integer; `unconverted` lists the values that failed the BIGINT cast.
    `added` maps additional column names to the vendor's JSON keys.
    """
    keys = REPORT_HEADER_KEYS | MEASURE_KEYS | dict(added or {})
    extracted = with_fields(
        reports, "raw_record", {f"raw_{name}": key for name, key in keys.items()}
    )
    raw_amounts = f"array({', '.join(f'raw_{name}' for name in MEASURES)})"
    converted = with_columns_no_pushdown(
        extracted,
        f"{casts.parse_iso_date('raw_fiscal_date_ending')} AS fiscal_date_ending",
        f"nullif(raw_reported_currency, '{NULL_SENTINEL}') AS reported_currency",
        f"transform({raw_amounts}, text -> {casts.parse_integer('text')}) AS amounts",
    )
    failed_casts = f"filter({raw_amounts}, (text, i) -> amounts[i] IS NULL AND text != '{NULL_SENTINEL}')"
    return with_columns_no_pushdown(
        converted, f"{failed_casts} AS unconverted"
    ).selectExpr(
        "*",
        f"""fiscal_date_ending IS NOT NULL AND reported_currency IS NOT NULL
            AND forall(unconverted, text -> {casts.is_integer("text")}) AS well_typed""",
    )


def measure_columns(amounts: str = "amounts") -> list[str]:
    """Return select expressions that unpack the measures array into named columns."""
    return [f"{amounts}[{index}] AS {name}" for index, name in enumerate(MEASURES)]


def _balance_mismatch_sql() -> str:
    """Build a SQL predicate for assets != liabilities + equity on integers of any length.

    Subtracts digit by digit, most significant first. Once the running difference exceeds 2 in
    magnitude, the remaining digits cannot cancel it.
    """
    digit_strings = [f"regexp_extract(raw_{name}, '[0-9]+', 0)" for name in TOTALS]
    width = f"greatest({', '.join(f'length(raw_{name})' for name in TOTALS)})"
    digits = ", ".join(
        f"CAST(split(lpad({text}, {width}, '0'), '') AS ARRAY<INT>)"
        for text in digit_strings
    )
    next_diff = (
        f"10 * gap + d.`0` - d.`1` - if(contains(raw_{TOTALS[2]}, '-'), -d.`2`, d.`2`)"
    )
    return f"aggregate(arrays_zip({digits}), 0, (gap, d) -> greatest(least({next_diff}, 9), -9)) != 0"


def _reject_reason_sql() -> str:
    assets, liabilities, equity = (f"try_cast(raw_{name} AS DOUBLE)" for name in TOTALS)
    decimal_mismatch = "{} != {} + {}".format(
        *(f"try_cast(raw_{name} AS DECIMAL(37,0))" for name in TOTALS)
    )
    return f"""
        CASE WHEN NOT well_typed THEN 'invalid_type'
             WHEN {assets} < 0 OR {liabilities} < 0 THEN 'negative_ledger'
             WHEN {assets} != 0 AND {liabilities} != 0 AND {equity} != 0
                 AND coalesce({decimal_mismatch}, {_balance_mismatch_sql()}) THEN 'unbalanced'
             WHEN size(unconverted) > 0
                 OR length(reported_currency) > {MAX_LENGTHS["reported_currency"]}
                 THEN 'out_of_range'
        END"""


def build_statement_records(
    calls: DataFrame, keep_empty: bool = False, added: Mapping[str, str] | None = None
) -> DataFrame:
    """Return each report with its typed values, or with nulls and the first validation rule it fails.

    Assets must equal liabilities plus equity only when all three are present and nonzero.
    `added` maps additional measure columns to the vendor's JSON keys. These never cause a
    rejection: a value that isn't a 64-bit integer becomes null.
    """
    reports = flatten_reports(calls, keep_empty)
    validated = with_columns_no_pushdown(
        normalize_reports(reports, added), f"{_reject_reason_sql()} AS reject_reason"
    )
    added_columns = (
        f"{casts.parse_integer(f'raw_{name}')} AS {name}" for name in added or ()
    )
    values = f"struct({', '.join(['fiscal_date_ending', 'reported_currency', 'amounts', *added_columns])})"
    return with_columns_no_pushdown(
        validated, f"if(reject_reason IS NULL, {values}, NULL) AS valid"
    ).selectExpr(
        *(name for name in reports.columns if name != "raw_record"),
        "concat(period_type, '/', report_index) AS entry_key",
        "raw_fiscal_date_ending AS raw_date",
        "valid.fiscal_date_ending",
        "valid.reported_currency",
        *measure_columns("valid.amounts"),
        *(f"valid.{name}" for name in added or ()),
        "reject_reason",
        f"if(reject_reason IS NULL, NULL, coalesce({strip_markers('raw_record')}, 'null')) AS raw_record",
    )
