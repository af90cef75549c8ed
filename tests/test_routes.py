"""Parsing, validation and enrichment in the batch and streaming pipelines. Invalid input is synthetic."""

import json
import random
import time
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwheel.functions import json_values
from cartwheel.plans import batch, messages
from cartwheel.quality.feeds import profile_schema_drift
from cartwheel.schemas import EVENT_FIELDS
from cartwheel.session import settings
from tests.support import (
    ABSENT,
    EXPORT_SCHEMA,
    RawJson,
    make_export_row,
    create_df,
    create_messages_df,
    make_payload,
    collect_records,
)


def expect_rejection(reason: str) -> dict:
    return {"reason": reason}


def expect_price(price: str | None, band: str | None) -> dict:
    return {"price": price and Decimal(price), "rango_precio": band}


def expect_category_levels(*names: str | None) -> dict:
    return dict(zip(("categoria_principal", "subcategoria", "tipo_producto"), names))


def expect_event_time(*parts: int) -> dict:
    return {"event_time": datetime(*parts)}


# Inputs that both pipelines parse identically. Numeric values are unquoted in message payloads.
SHARED_CASES = [
    ("price", "-1", expect_price("-1", "barato")),
    ("price", "49.99", expect_price("49.99", "barato")),
    ("price", "49.999", expect_price("50", "barato")),
    ("price", "50", expect_price("50", "medio")),
    ("price", "199.99", expect_price("199.99", "medio")),
    ("price", "200", expect_price("200", "alto")),
    ("price", "1.005", expect_price("1.01", "barato")),
    ("price", "-1.005", expect_price("-1.01", "barato")),
    ("price", "1.00499999999999999999", expect_price("1.00", "barato")),
    ("price", "1.5e2", expect_price("150", "medio")),
    ("price", "1e-99999999", expect_price("0", "barato")),
    ("price", "0e99", expect_price("0", "barato")),
    ("price", "9999999999.994", expect_price("9999999999.99", "alto")),
    ("category_id", "9" * 38, {"category_id": Decimal("9" * 38)}),
    ("category_id", "1.234567890123456789e18", {"category_id": 1234567890123456789}),
    ("category_id", "-2.5", {"category_id": -3}),
    ("user_id", "9223372036854775807", {"user_id": 2**63 - 1}),
    ("user_id", "-9223372036854775808", {"user_id": -(2**63)}),
    ("brand", " ÑuΣ ", {"brand": " ÑuΣ ", "brand_clean": " ñuς "}),
    ("category_code", "a", expect_category_levels("a", None, None)),
    ("category_code", "a.b.c.d", expect_category_levels("a", "b", "c")),
    ("category_code", "a..", expect_category_levels("a", "", "")),
    ("event_type", "purchase", {"tipo_interaccion": "compra", "es_compra": 1}),
    ("event_type", "cart", {"tipo_interaccion": "carrito", "es_compra": 0}),
    ("event_type", "😀" * 50, {"es_compra": 0}),
    ("event_time", "2025-03-09 02:30:00", expect_event_time(2025, 3, 9, 2, 30)),
    ("event_time", " 2025-04-01T10:15 ", expect_event_time(2025, 4, 1, 10, 15)),
    ("event_time", "2025-04-01", expect_event_time(2025, 4, 1)),
    (
        "event_time",
        "2025-04-01 10:15:07.25 UTC",
        expect_event_time(2025, 4, 1, 10, 15, 7, 250_000),
    ),
    *(
        ("event_time", text, expect_rejection("bad_time"))
        for text in (
            "",
            "2025-04-01T10:15Z",
            "2025-02-29",
            "2025-04-01T24:00:00",
            "2025-04-01 10:15:60",
            "2025-04-01 10:15:07.1234567",
            "2025-4-1",
            "2025-04-01\n",
            "0000-01-01",
            "now",
        )
    ),
]
NUMERIC_FIELDS = ("price", "category_id", "product_id", "user_id")

BATCH_CASES = [
    *SHARED_CASES,
    ("price", None, expect_price(None, "alto")),
    ("price", "12,50", expect_price(None, "alto")),
    ("price", "5d", expect_price(None, "alto")),
    ("price", " .5 ", expect_price("0.5", "barato")),
    *(
        ("price", text, expect_rejection("too_wide"))
        for text in ("9999999999.995", "1e999", "-inf", "NaN")
    ),
    ("category_id", "1" * 39, {"category_id": None}),
    ("product_id", " +12.7 ", {"product_id": 12}),
    ("product_id", "-0012", {"product_id": -12}),
    *(
        ("product_id", text, expect_rejection("bad_product"))
        for text in (None, "", "1e3", "x", ".5")
    ),
    ("user_id", "9223372036854775808", expect_rejection("bad_user")),
    ("brand", None, {"brand": "sin_marca", "brand_clean": "sin_marca"}),
    ("brand", "", {"brand": "sin_marca"}),
    ("category_code", "", {"category_code": "sin_categoria"}),
    ("category_code", "", expect_category_levels("sin_categoria", None, None)),
    ("event_type", "Purchase", {"tipo_interaccion": "desconocido", "es_compra": 0}),
    ("event_type", None, expect_rejection("no_type")),
    ("event_type", "", expect_rejection("no_type")),
    ("event_type", "x" * 51, expect_rejection("too_wide")),
    ("event_time", None, expect_rejection("bad_time")),
    (
        "event_time",
        "2025-04-01T01:15:07+05:30[UTC]",
        expect_event_time(2025, 3, 31, 19, 45, 7),
    ),
    (
        "event_time",
        "2025-04-01T10:15:07-00:30",
        expect_event_time(2025, 4, 1, 10, 45, 7),
    ),
    ("user_session", "", {"user_session": None, "origen_flujo": "batch"}),
]

STREAM_CASES = [
    *(
        (field, RawJson(text) if field in NUMERIC_FIELDS else text, outcome)
        for field, text, outcome in SHARED_CASES
    ),
    ("price", None, expect_price(None, None)),
    ("price", ABSENT, expect_rejection("missing_key")),
    *(
        ("price", value, expect_rejection("bad_price"))
        for value in ("9.99", True, [1], 1e10, RawJson("1e999"))
    ),
    ("price", RawJson("NaN"), expect_rejection("malformed")),
    ("price", RawJson("01"), expect_rejection("malformed")),
    ("price", RawJson('"x", "price": 3'), expect_price("3", "barato")),
    ("category_id", ABSENT, {"category_id": None}),
    ("category_id", "+12", {"category_id": 12}),
    *(
        ("category_id", value, expect_rejection("bad_field"))
        for value in ("none", "1.5", RawJson("1" * 39))
    ),
    ("product_id", 12.5, {"product_id": 13}),
    ("product_id", RawJson("900000000000000001.5"), {"product_id": 900000000000000002}),
    ("product_id", RawJson("1e3"), {"product_id": 1000}),
    ("product_id", "-012", {"product_id": -12}),
    *(
        ("user_id", value, expect_rejection("bad_id"))
        for value in (None, "12.7", " 1", False, 2**63)
    ),
    ("brand", None, {"brand": None, "brand_clean": "sin_marca"}),
    ("brand", "", {"brand": "", "brand_clean": "sin_marca"}),
    ("brand", 'a"b\\|null, 1', {"brand": 'a"b\\|null, 1'}),
    ("brand", "null", {"brand": "null"}),
    *(
        ("brand", value, expect_rejection("bad_field"))
        for value in (5, True, RawJson('{"x": 1, "x": 2}'))
    ),
    (
        "category_code",
        "",
        {"category_code": "", **expect_category_levels(None, None, None)},
    ),
    ("event_type", "Purchase", {"tipo_interaccion": "Purchase", "es_compra": 0}),
    ("event_type", None, {"tipo_interaccion": None, "es_compra": 0}),
    ("event_type", "x" * 51, expect_rejection("bad_field")),
    ("event_time", None, {"event_time": None}),
    ("event_time", 1741608000, expect_rejection("bad_time")),
    (
        "event_time",
        "2025-04-01T10:15:07+05:30",
        expect_event_time(2025, 4, 1, 10, 15, 7),
    ),
    ("user_session", "", {"user_session": "", "origen_flujo": "streaming"}),
    ("extra", {"user_id": "other", "list": [1, {"a": None}]}, {"user_id": 7}),
]


def find_mismatches(cases, results) -> list:
    assert len(results) == len(cases)
    mismatches = []
    for (field, value, outcome), result in zip(cases, results):
        expected = {"reason": None, **outcome}
        if {name: result[name] for name in expected} != expected:
            mismatches.append((field, value, {name: result[name] for name in expected}))
    return mismatches


@pytest.fixture(
    params=[("true", "UTC"), ("false", "America/New_York")], ids=["ansi", "lenient"]
)
def any_session(spark, request):
    ansi_enabled, time_zone = request.param
    with settings(
        spark,
        {
            "spark.sql.ansi.enabled": ansi_enabled,
            "spark.sql.session.timeZone": time_zone,
        },
    ):
        yield spark


def test_batch_rules(any_session):
    rows = [
        make_export_row(row_seq=n, **dict([case[:2]]))
        for n, case in enumerate(BATCH_CASES)
    ]
    enriched_df = batch.enrich(
        batch.check_rows(create_df(any_session, rows, EXPORT_SCHEMA))
    )
    assert find_mismatches(BATCH_CASES, collect_records(enriched_df, "row_seq")) == []


def test_stream_rules(any_session):
    payloads = [make_payload(**{field: value}) for field, value, _ in STREAM_CASES]
    enriched_df = messages.enrich(
        messages.validate_messages(create_messages_df(any_session, payloads))
    )
    assert (
        find_mismatches(STREAM_CASES, collect_records(enriched_df, "msg_offset")) == []
    )


def test_reports_first_matching_rejection_reason(spark):
    reasons = ["no_type", "bad_time", "bad_product", "bad_user", "too_wide"]
    invalid_fields = dict(
        event_type="", event_time="x", product_id="x", user_id="x", price="nan"
    )
    overrides = list(invalid_fields.items())
    rows = [
        make_export_row(row_seq=n, **dict(overrides[n:])) for n in range(len(overrides))
    ]
    validated_df = batch.check_rows(create_df(spark, rows, EXPORT_SCHEMA))
    rejected_rows = collect_records(batch.rejected_rows(validated_df), "row_seq")
    assert [row["reason"] for row in rejected_rows] == reasons
    assert [{name: row[name] for name in rows[0]} for row in rejected_rows] == rows


def test_accepts_minute_precision_timestamps_when_repair_is_enabled(spark):
    timestamps = [
        "2025-04-01T10:15Z[UTC]",
        "2025-04-01T10:15+02:00",
        "2025-04-01T10:15:07Z",
        "x",
    ]
    rows = [
        make_export_row(row_seq=n, event_time=ts) for n, ts in enumerate(timestamps)
    ]
    raw_df = create_df(spark, rows, EXPORT_SCHEMA)
    recovered = [
        row["event_time"]
        for row in collect_records(batch.recover_minute_time_rows(raw_df), "row_seq")
    ]
    assert recovered == [datetime(2025, 4, 1, 10, 15), datetime(2025, 4, 1, 8, 15)]
    assert batch.valid_rows(raw_df).count() == 1
    assert batch.valid_rows(raw_df, repair_minutes=True).count() == 3


def parse_strict_json_object(payload: bytes | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(
            payload.decode(),
            parse_constant=reject_constant,
            parse_int=RawJson,
            parse_float=RawJson,
        )
    except (AttributeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


@pytest.mark.parametrize(
    "extra",
    [ABSENT, {"a": [1, -2.5e3, None, True], "b": {}}],
    ids=["usual layout", "nested extra"],
)
def test_parses_only_strict_json_objects(spark, extra):
    """Validation and parsing of randomly corrupted payloads must match Python's JSON parser."""
    rng = random.Random(3)
    payloads = [
        None,
        b"",
        b"null",
        b"[{}]",
        b"{}",
        b"{} x",
        b"{}{}",
        b"{},{}",
        b"{}]",
        b"{1: 2}",
    ]
    payloads += [
        b"{'a': 1}",
        b"\xef\xbb\xbf{}",
        b'{},{"end": ""}]',
        b'{"a": "x, 1}',
        b' {"a":\n1} ',
    ]
    payloads += [
        b"\x01".join([b"1|"] * 9),
        make_payload(brand="\x01"),
        make_payload(brand='","'),
    ]
    for _ in range(3_000):
        corrupted = bytearray(
            make_payload(brand=rng.choice(['é\\"', "plain"]), extra=extra)
        )
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(corrupted))
            replacement = rng.choices(
                b'"\\{}[]:, 01.e-nu|\xff\t\x01', k=rng.randint(0, 2)
            )
            corrupted[offset : offset + rng.randint(0, 3)] = replacement
        payloads.append(bytes(corrupted))

    fields = json_values.parse_fields(F.col("payload"), EVENT_FIELDS)
    parsed_df = create_messages_df(spark, payloads).select(
        "msg_offset",
        F.transform(fields, json_values.string).alias("strings"),
        F.transform(fields, json_values.number).alias("numbers"),
    )
    for payload, result in zip(
        payloads, collect_records(parsed_df, "msg_offset"), strict=True
    ):
        expected = parse_strict_json_object(payload)
        if expected is None:
            assert result["strings"] is None, payload
            continue
        values = [expected.get(key) for key in EVENT_FIELDS]
        assert result["strings"] == [
            v if type(v) is str else None for v in values
        ], payload
        assert result["numbers"] == [
            v if type(v) is RawJson else None for v in values
        ], payload


@pytest.mark.parametrize(
    "extra", [ABSENT, [[{"deep": "é" * 50_000}]] * 3], ids=["usual", "extra"]
)
def test_large_values_are_not_truncated(spark, extra):
    token = 'é"\\\n😀x' * 200_000
    messages_df = create_messages_df(
        spark, [make_payload(user_session=token, extra=extra)]
    )
    (event,) = collect_records(messages.valid_messages(messages_df))
    assert event["user_session"] == token


def test_schema_drift_uses_last_value_of_duplicate_key(spark):
    payload = b'{"a": 1, "\\u0061": "1", "price": {"a": 1, "a": 2}, "": [], "b": false, "c": null}'
    drift = collect_records(
        profile_schema_drift(create_messages_df(spark, [payload, b"[]"]))
    )
    assert {(row["key_name"], row["json_type"], row["expected"]) for row in drift} == {
        ("a", "string", False),
        ("price", "object", True),
        ("", "array", False),
        ("b", "boolean", False),
        ("c", "null", False),
    }


def test_rejects_large_malformed_payloads_within_time_limit(spark):
    user_session = '"\\' * 250_000
    payload = make_payload(extra=1, user_session=user_session)
    malformed = [
        payload[:-2],
        payload[:-3],
        payload.replace(b"\\\\", b"\\\n"),
        make_payload() + b', "open',
    ]
    messages_df = create_messages_df(spark, [payload, *malformed])
    start_time = time.monotonic()
    valid_row, *rejected_rows = collect_records(
        messages.validate_messages(messages_df), "msg_offset"
    )
    assert collect_records(profile_schema_drift(messages_df)) == collect_records(
        profile_schema_drift(create_messages_df(spark, [payload]))
    )
    assert time.monotonic() - start_time < 120
    assert valid_row["user_session"] == user_session
    assert [row["reason"] for row in rejected_rows] == ["malformed"] * len(malformed)


def test_price_band_is_exact_beyond_double_precision(spark):
    expected_bands = {
        "49.99999999999999999": "barato",
        "0.4999999999999999999999e2": "barato",
        "50.00000000000000001": "medio",
        "5e1": "medio",
        "199.999999999999999999": "medio",
        "200.000000000000000001": "alto",
    }
    rows = [
        {"row_seq": n, **make_export_row(price=price)}
        for n, price in enumerate(expected_bands)
    ]
    batch_events_df = batch.enrich(
        batch.valid_rows(create_df(spark, rows, EXPORT_SCHEMA))
    )
    messages_df = create_messages_df(
        spark, [make_payload(price=RawJson(price)) for price in expected_bands]
    )
    stream_events_df = messages.enrich(messages.valid_messages(messages_df))
    for events_df, sort_col in (
        (batch_events_df, "row_seq"),
        (stream_events_df, "msg_offset"),
    ):
        assert [
            event["rango_precio"] for event in collect_records(events_df, sort_col)
        ] == list(expected_bands.values())
