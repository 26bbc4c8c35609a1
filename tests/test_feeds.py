"""Tests for response classification and record validation. All malformed bodies are synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quotelake.audits.vendor import find_symbol_mismatches
from quotelake.feeds import queries, records
from quotelake.feeds.prices import build_price_records
from quotelake.feeds.responses import classify
from quotelake.feeds.statements import build_statement_records
from quotelake.schemas import (
    BAR,
    MEASURES,
    PRICE_FEED,
    REPORT_ARRAY_KEYS,
    STATEMENT_FEED,
    TOTALS,
)
from quotelake.sources.exports import read_table
from tests.builders import (
    entry,
    log_row,
    price_body,
    raw_log,
    report,
    response,
    responses,
    statement_body,
)
from tests.support import rows

pytestmark = pytest.mark.usefixtures("spark")


def classify_bodies(bodies, feed=None):
    return classify(
        responses(
            *(response(i, "acme", body, feed=feed) for i, body in enumerate(bodies))
        )
    )


def to_json_with_raw_value(record, raw_value: str) -> str:
    """Serialize the record to JSON, replacing each "?" placeholder with `raw_value` verbatim."""
    return json.dumps(record).replace('"?"', raw_value)


def expected_status(body: str) -> str:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return "FAILED"
    if not isinstance(document, dict):
        return "FAILED"
    return (
        "ERROR"
        if document.keys() & {"Error Message", "Information", "Note"}
        else "SUCCESS"
    )


STATUSES = {
    "{}": "SUCCESS",
    ' \n{"a": 1, "a": 2}\r\n': "SUCCESS",
    '{"note": 1, "Meta Data": {"Note": "nested"}}': "SUCCESS",
    '{"Note": null}': "ERROR",
    '{"N\\u006fte": 1}': "ERROR",
    '{"Error Message": "x"}': "ERROR",
    price_body({"2024-01-02": entry()}, Information="Slow down."): "ERROR",
    **dict.fromkeys(
        ["", " ", "[]", "[{}]", "null", '"{}"', "<html>", '{"a": 1'], "FAILED"
    ),
    **dict.fromkeys(
        ["{} x", "{}{}", "{},{}", "{}]", "{},{}]", "{}}", "{},", "﻿{}"], "FAILED"
    ),
    **dict.fromkeys(
        ["{'a': 1}", '{"a": NaN}', '{"a": 01}', '{"a": 1,}', '{"a": "\n"}'], "FAILED"
    ),
}


def test_success_requires_single_well_formed_json_object():
    actual = dict(rows(classify_bodies(STATUSES), "response_json", "status"))
    assert actual == STATUSES == {body: expected_status(body) for body in STATUSES}


KEYS = st.sampled_from(["Note", "a", '"', "é"])
DOCUMENTS = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | st.text(max_size=3),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(KEYS, children, max_size=2),
    max_leaves=4,
)


@st.composite
def damaged_documents(draw):
    text = json.dumps(draw(st.dictionaries(KEYS, DOCUMENTS, max_size=2)))
    offset = draw(st.integers(0, len(text)))
    return (
        text[:offset]
        + draw(st.text('{}[],:"\\ 0e.-', max_size=2))
        + text[offset + draw(st.integers(0, 2)) :]
    )


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(damaged_documents(), min_size=80, max_size=80))
def test_classification_matches_strict_json_parser(bodies):
    assert rows(classify_bodies(bodies), "id", "status") == list(
        enumerate(map(expected_status, bodies))
    )


def test_classify_requires_2xx_status_and_deduplicates_responses():
    statuses = (None, 199, 200, 200, 299, 300)
    calls = classify(
        responses(*(response(s or 0, " straße", "{}", http_status=s) for s in statuses))
    )
    assert rows(calls, "id", "status") == [
        (0, "FAILED"),
        (199, "FAILED"),
        (200, "SUCCESS"),
        (299, "SUCCESS"),
        (300, "FAILED"),
    ]
    assert set(rows(calls, "ticker")) == {(" STRASSE",)}


PRICE_VALIDATION_CASES = [
    (entry(open_price="50", close="1"), None),
    (entry(low_price="12", volume="0"), None),
    (entry(volume=" +12.00 ", close=" 1.5e+1 ", open_price=".5"), None),
    (entry(volume="-0", low_price="0.00004", high_price="99999999.99994"), None),
    (entry(volume=str(2**63 - 1)), None),
    (to_json_with_raw_value(entry(volume="?"), "38784789.0"), None),
    *(
        (entry(close=value), "invalid_type")
        for value in (..., None, True, [1], "", "None", "NaN")
    ),
    *(
        (entry(close=value), "invalid_type")
        for value in ("Infinity", "1,5", "1d", "1e", "١٢", "1\n")
    ),
    *(
        (entry(volume=value), "invalid_type")
        for value in (..., "12.5", "1e3", "1_000", "0x10", "")
    ),
    (to_json_with_raw_value(entry(volume="?"), "1e3"), "invalid_type"),
    *((text, "invalid_type") for text in ("null", '"halted"', "[1]", "7", "{}")),
    (json.dumps([entry()]), "invalid_type"),
    (json.dumps(repr(entry())), "invalid_type"),
    (json.dumps(json.dumps(entry())), "invalid_type"),
    (json.dumps(json.dumps(entry(), indent=2)), "invalid_type"),
    (entry(close="0", volume="x"), "invalid_type"),
    (entry(close="0", volume="-1"), "non_positive_price"),
    *(
        (entry(close=value), "non_positive_price")
        for value in ("-1", "-1e30", "1e-999999999", "0e999999999")
    ),
    (entry(volume="-1", low_price="13"), "negative_volume"),
    (entry(volume="-" + "9" * 50), "negative_volume"),
    (entry(low_price="12.000000000000000001"), "low_above_high"),
    (
        to_json_with_raw_value(entry(low_price="?"), "12.000000000000000001"),
        "low_above_high",
    ),
    (entry(low_price="1e30", high_price="1e25"), "low_above_high"),
    *(
        (entry(high_price=value), "out_of_range")
        for value in ("99999999.99995", "1e30", "1e999999999")
    ),
    (to_json_with_raw_value(entry(high_price="?"), "1e400"), "out_of_range"),
    (entry(volume=str(2**63)), "out_of_range"),
]


def test_price_reject_reason_is_first_failed_rule():
    payloads = [
        payload if isinstance(payload, str) else json.dumps(payload)
        for payload, _ in PRICE_VALIDATION_CASES
    ]
    bodies = [
        to_json_with_raw_value({"Time Series (Daily)": {"2024-01-02": "?"}}, payload)
        for payload in payloads
    ]
    reasons = [
        reason
        for _, reason in rows(
            build_price_records(classify_bodies(bodies)), "id", "reject_reason"
        )
    ]
    assert list(zip(payloads, reasons)) == [
        (p, reason) for p, (_, reason) in zip(payloads, PRICE_VALIDATION_CASES)
    ]


def test_dates_must_be_valid_yyyy_mm_dd():
    valid = ["0001-01-01", "1582-10-10", "2024-02-29", "9999-12-31"]
    invalid = [
        "2023-02-29",
        "2024-3-4",
        "2024",
        "0000-01-01",
        "2024-01-02 ",
        "2024-01-02T00:00",
        "",
        "{a}",
    ]
    entries = build_price_records(
        classify_bodies([price_body(dict.fromkeys(valid + invalid, entry()))])
    )
    assert dict(rows(entries, "raw_date", "price_date")) == {
        key: date.fromisoformat(key) if key in valid else None
        for key in valid + invalid
    }


def test_valid_prices_round_half_up_and_rejected_prices_are_null():
    series = {
        "2024-01-02": entry("1.00005", low_price="0.00004"),
        "2024-01-03": entry(volume="-1"),
    }
    entries = build_price_records(classify_bodies([price_body(series)]))
    assert rows(entries, *BAR) == [(None,) * 5, (10, 12, 0, Decimal("1.0001"), 5)]
    assert [
        json.loads(text)
        for (text,) in rows(records.get_rejected_records(entries), "raw_record")
    ] == [entry(volume="-1")]


def test_duplicate_date_keeps_last_value():
    pairs = [
        ("2024-01-02", entry("0")),
        ("2024-01-03", entry()),
        ("2024-01-02", entry("7")),
        ("2024-01-03", None),
    ]
    series = ", ".join(f'"{key}": {json.dumps(value)}' for key, value in pairs)
    entries = build_price_records(
        classify_bodies([f'{{"Time Series (Daily)": {{{series}}}}}'])
    )
    assert rows(entries, "raw_date", "close_price") == [
        ("2024-01-02", 7),
        ("2024-01-03", None),
    ]


def test_price_call_without_valid_entries_reports_no_valid_rows():
    bodies = [
        "{}",
        *map(
            price_body,
            ({}, None, "", [entry()], {"x": 1}, {"2024-01-02": entry(), "x": 1}),
        ),
    ]
    outcomes = records.summarize_call_outcomes(
        build_price_records(classify_bodies(bodies), keep_empty=True)
    )
    assert [
        row[1:]
        for row in rows(outcomes, "id", "outcome", "loaded_rows", "skipped_rows")
    ] == [
        *[("NO_VALID_ROWS", 0, 0)] * 5,
        ("NO_VALID_ROWS", 0, 1),
        ("LOADED", 1, 1),
    ]


def report_with_totals(*totals, **overrides):
    return report(**dict(zip(TOTALS, map(str, totals))), **overrides)


REPORT_VALIDATION_CASES = [
    (report_with_totals(100, 120, -20), None),
    (report_with_totals(100, 60, 0), None),
    (report_with_totals(0, 60, 41), None),
    (report_with_totals(100, "None", 41), None),
    (
        report(goodwill=None, inventory=" -7.0 ", common_stock=2**63 - 1, currency=""),
        None,
    ),
    *(
        (value, "invalid_type")
        for value in (None, "withdrawn", [report()], json.dumps(report()))
    ),
    *(
        (report(ending=value), "invalid_type")
        for value in (..., "None", "2023-13-01", 20231231)
    ),
    *((report(currency=value), "invalid_type") for value in (..., None, "None")),
    *(
        (report(goodwill=value), "invalid_type")
        for value in ("none", " None", "", "1.5", True, {})
    ),
    (report_with_totals(-1, "None", "None"), "negative_ledger"),
    (report_with_totals(100, -10, 111), "negative_ledger"),
    (report_with_totals(-(10**50), 1, 1), "negative_ledger"),
    (report_with_totals(100, 60, 41, currency="USD (thousands)"), "unbalanced"),
    (report_with_totals(2**63 - 1, 2**63 - 1, 2**63 - 1), "unbalanced"),
    (report_with_totals(2**70 + 2, 2**70, 1), "unbalanced"),
    (report_with_totals(2**70 + 1, 2**70, 1), "out_of_range"),
    (report(goodwill=str(2**63)), "out_of_range"),
    (report(currency="ELEVENCHARS"), "out_of_range"),
]


def test_report_reject_reason_is_first_failed_rule():
    payloads = [payload for payload, _ in REPORT_VALIDATION_CASES]
    actual = rows(
        build_statement_records(classify_bodies([statement_body(payloads)])),
        "report_index",
        "reject_reason",
    )
    assert [
        (payloads[index], reason) for index, reason in actual
    ] == REPORT_VALIDATION_CASES


def test_each_measure_maps_to_its_column():
    amounts = {name: 1000 + index for index, name in enumerate(MEASURES)} | {
        "total_assets": 2030
    }
    reports = build_statement_records(
        classify_bodies([statement_body(quarterly=[report(**amounts)])])
    )
    assert rows(reports, "entry_key", *MEASURES) == [("Quarterly/0", *amounts.values())]


def test_unquoted_amount_keeps_full_precision():
    body = to_json_with_raw_value(
        {"annualReports": [report(goodwill="?")]}, "9007199254740993.0"
    )
    assert rows(build_statement_records(classify_bodies([body])), "goodwill") == [
        (9007199254740993,)
    ]


def test_malformed_annual_array_does_not_affect_quarterly_reports():
    bodies = [
        statement_body(malformed, [report()])
        for malformed in (None, "", "[{}]", 5, {"a": [report()]})
    ]
    reports = build_statement_records(
        classify_bodies([*bodies, '{"symbol": "ACME"}'], STATEMENT_FEED)
    )
    assert rows(reports, "entry_key", "reject_reason") == [("Quarterly/0", None)] * len(
        bodies
    )


def test_strict_parsing_drops_only_responses_with_invalid_entries():
    valid = {"2024-01-02": entry()}
    calls = classify_bodies(
        [
            price_body(valid),
            price_body(valid | {"2024-01-03": entry("x")}),
            price_body({}),
        ]
    )
    assert rows(records.drop_calls_with_rejects(build_price_records(calls)), "id") == [
        (0,)
    ]


def test_deduplication_keeps_latest_valid_record():
    inputs = [(1, 5, "1"), (2, 5, "2"), (3, None, "3"), (4, 4, "4"), (5, 6, "0")]
    calls = classify(
        responses(
            *(
                response(i, "a", price_body({"2024-01-02": entry(close)}), at)
                for i, at, close in inputs
            )
        )
    )
    assert rows(
        records.get_latest_valid_records(build_price_records(calls), PRICE_FEED),
        "source_id",
        "close_price",
    ) == [(2, 2)]


def test_flattened_reports_match_response_bodies(spark, export):
    expected = {
        (call.id, period, index): raw_report
        for call in classify(read_table(spark, export, "vendor_responses")).collect()
        if call.status == "SUCCESS" and call.api_called == STATEMENT_FEED
        for period, key in REPORT_ARRAY_KEYS.items()
        if isinstance(
            reports := json.loads(call.response_json, parse_float=Decimal).get(key),
            list,
        )
        for index, raw_report in enumerate(reports)
    }
    flattened = queries.flatten_balance_sheets(spark, export).collect()
    assert {
        row[:3]: row.raw_record and _parse_if_json_object(row.raw_record)
        for row in flattened
    } == expected


def _parse_if_json_object(text: str):
    return json.loads(text, parse_float=Decimal) if text.startswith("{") else text


def test_rejected_entries_preserve_raw_keys_strings_and_numbers():
    raw_entries = {
        "{'x": '{"1. open":-1.50,"a:":"-1.5","b":[1e400,9007199254740993.0,"{}"],"{":"\\":1.5"}',
        " {'x": "-1.5",
    }
    series = ", ".join(
        f'"{key}":{" " * 200}{value}' for key, value in raw_entries.items()
    )
    body = f"""{{"Time Series (Daily)": {{{series}, "s": {json.dumps(json.dumps(entry()))}}}}}"""
    rejects = records.get_rejected_records(build_price_records(classify_bodies([body])))
    assert dict(rows(rejects, "raw_date", "raw_record")) == raw_entries | {
        "s": json.dumps(entry())
    }


def test_double_encoded_entry_with_unicode_escape_is_rejected():
    double_encoded = json.dumps(json.dumps(entry())).replace("{", "\\u007B")
    body = to_json_with_raw_value(
        {"Time Series (Daily)": {"2024-01-02": "?"}}, double_encoded
    )
    assert rows(build_price_records(classify_bodies([body])), "reject_reason") == [
        ("invalid_type",)
    ]


def test_currency_and_symbol_preserve_raw_values():
    reports = build_statement_records(
        classify_bodies([statement_body([report(currency="{'USD")])])
    )
    assert rows(reports, "reported_currency") == [("{'USD",)]
    symbols = {"{'X": "{'X", "A": {"v": 1.5}}
    log = raw_log(
        *(
            log_row(n, t, statement_body(symbol=s))
            for n, (t, s) in enumerate(symbols.items())
        )
    )
    assert rows(find_symbol_mismatches(log), "body_symbol") == [('{"v":1.5}',)]


def test_totals_are_summed_with_arbitrary_precision():
    huge = 10**45
    cases = [
        (huge, huge - 1, 1),
        (huge, huge, 1),
        (huge - 1, 2 * huge, -huge - 1),
        (huge, 2 * huge, 1 - huge),
    ]
    body = statement_body(
        [report(**dict(zip(TOTALS, map(str, totals)))) for totals in cases]
    )
    reasons = rows(
        build_statement_records(classify_bodies([body])),
        "report_index",
        "reject_reason",
    )
    assert reasons == list(enumerate(["out_of_range", "unbalanced"] * 2))


def test_ticker_uppercasing_is_locale_independent(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        calls = classify(responses(response(1, "åiß", "{}")))
        assert rows(calls, "ticker") == [("ÅISS",)]
    finally:
        locale.setDefault(original_locale)
