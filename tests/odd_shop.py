"""Small synthetic shop dataset covering skew and edge cases.

The data is skewed: one user, session, product and duplicated event each account for about a third
of the rows. Timestamps use coarse intervals, so ties and boundary values are common; some have
fractional seconds, fall in the New York DST gap, or are outliers by years. Every nullable column
contains nulls, and the input is deliberately corrupted.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import ABSENT, RawJson, make_export_row, make_payload

_DAYS = [
    datetime(2025, 3, day, 1) for day in (1, 2, 8, 9, 9, 9, 10, 16, 17, 29, 30, 31)
]
_OUTLIER_DAYS = [datetime(2020, 1, 1), datetime(1969, 12, 31, 23), datetime(2031, 7, 1)]
_PRICE_TEXTS = "-5 0 0.01 2 8 10 10 10 12.5 20 49.99 50 50.01 200 9999999999.99"
_PRICES = [Decimal(text) for text in _PRICE_TEXTS.split()]
_EVENT_TYPES = (
    ["view"] * 8
    + ["cart"] * 4
    + ["purchase"] * 4
    + ["Purchase", "view ", "a>b", "", None]
)
_CATEGORY_CODES = [
    "a.b.c",
    "a.b.d.e",
    "a..c",
    "A",
    "b.x",
    "é.y",
    "z.z",
    ".x",
    "sin_categoria",
    "",
    None,
]
_BRANDS = [
    "Acme",
    "ACME",
    " acme",
    "Ñu, S.A.",
    'say "hi"',
    "back\\slash",
    "sin_marca",
    "",
    None,
]
_BIG_ID = 900_000_000_000_000_001


def _generate_event(rng: random.Random) -> dict:
    day = rng.choice(_OUTLIER_DAYS if rng.random() < 0.02 else _DAYS)
    event_time = day + rng.randrange(10) * timedelta(minutes=15)
    event_time += timedelta(
        seconds=rng.choice([0, 0, 0, 0, 1, 30, 59, 60, 0.5, 59.999999])
    )
    is_crawler = rng.random() < 0.35
    user_id = 1 if is_crawler else rng.choice([-3, _BIG_ID, *range(2, 40)])
    session_id = (
        "crawl"
        if is_crawler
        else rng.choice([f"t{user_id}", f"u{user_id}", f"t{user_id}", ""])
    )
    if not is_crawler and rng.random() < 0.03:
        session_id = f"t{user_id + 1}"
    event = {
        "event_time": event_time,
        "event_type": rng.choice(_EVENT_TYPES),
        "product_id": (
            1 if rng.random() < 0.35 else rng.choice([-7, _BIG_ID, *range(2, 28)])
        ),
        "user_id": user_id,
        "user_session": session_id,
        "price": rng.choice(_PRICES),
    }
    return {
        name: None if rng.random() < 0.03 else value for name, value in event.items()
    }


def _generate_events(rng: random.Random, count: int) -> list[dict]:
    duplicate_event = dict(
        event_time=datetime(2025, 3, 9, 2, 30),
        event_type="cart",
        product_id=1,
        user_id=1,
        user_session="crawl",
        price=Decimal(10),
    )
    return [
        duplicate_event if rng.random() < 0.3 else _generate_event(rng)
        for _ in range(count)
    ]


def _generate_product(rng: random.Random, product_id: int) -> dict:
    category_code = rng.choice(_CATEGORY_CODES)
    brand = rng.choice(_BRANDS)
    levels = category_code.split(".") if category_code else []
    return {
        "product_id": product_id,
        "category_id": rng.choice([None, Decimal(10**37), Decimal(5), Decimal(6)]),
        "category_code": category_code,
        **dict(zip(("categoria_principal", "subcategoria", "tipo_producto"), levels)),
        "brand": brand,
        "brand_clean": rng.choice([brand and brand.lower(), "sin_marca", None]),
        "price": rng.choice([None, *_PRICES]),
        "rango_precio": rng.choice(["barato", "medio", "alto", None]),
    }


def _sample_corruption(rng: random.Random, corruptions: list[dict]) -> dict:
    return rng.choice(corruptions) if rng.random() < 0.15 else {}


def _generate_export_row(rng: random.Random, event: dict) -> dict:
    row = {name: None if value is None else str(value) for name, value in event.items()}
    if event["event_time"]:
        tz_suffix = rng.choice(["Z[UTC]"] * 5 + ["", "-05:30"])
        row["event_time"] = event["event_time"].isoformat() + tz_suffix
    corruptions = [
        {"event_time": "2025-03-09T02:30Z[UTC]"},
        {"event_time": "2025-02-30T00:00:00Z"},
        {"event_type": "x" * 51},
        {"product_id": " +2.9 "},
        {"user_id": "9223372036854775808"},
        {"price": "49.999"},
        {"price": "-Inf"},
        {"price": "12,50"},
        {"category_id": "1.5e18"},
    ]
    product_attributes = {
        "category_code": rng.choice(_CATEGORY_CODES),
        "brand": rng.choice(_BRANDS),
    }
    return make_export_row(
        **{**row, **product_attributes, **_sample_corruption(rng, corruptions)}
    )


def _generate_payload(rng: random.Random, event: dict) -> bytes | None:
    event_time = event["event_time"]
    price = event["price"]
    json_price = None if price is None else RawJson(price)
    fields = {
        **event,
        "event_time": event_time and str(event_time),
        "price": json_price,
    }
    corruptions = [
        {"price": "9.99"},
        {"price": ABSENT},
        {"brand": ABSENT},
        {"brand": ["x"]},
        {"product_id": RawJson("2.5")},
        {"user_id": "+4"},
        {"event_time": "soon"},
        {"extra": {"nested": [1, None]}},
        {"category_code": "", "brand": ""},
    ]
    if rng.random() < 0.03:
        return rng.choice(
            [None, b"", b"[1]", b"{oops", b'{"a": "\xff"}', make_payload()[:-1]]
        )
    return make_payload(**{**fields, **_sample_corruption(rng, corruptions)})


def tables() -> dict[str, list[dict]]:
    rng = random.Random(11)
    fact_ids = rng.sample(range(1, 9_000), 1_800)
    facts = [
        {
            "evento_id": fact_id,
            **event,
            "tipo_interaccion": rng.choice(["visualizacion", "carrito", None]),
            "es_compra": rng.choice([0, 0, 1, None]),
            "origen_flujo": rng.choice(["batch", "streaming", None]),
        }
        for fact_id, event in zip(fact_ids, _generate_events(rng, len(fact_ids)))
    ]
    source_events = _generate_events(rng, 1_200)
    csv_rows = [
        {
            "row_seq": seq,
            "file_name": f"week {seq % 3}.csv",
            **_generate_export_row(rng, event),
        }
        for seq, event in zip(rng.sample(range(-50, 10**12), 700), source_events[:700])
    ]
    start = datetime(2025, 3, 9)
    messages = [
        {
            "msg_partition": 0,
            "msg_offset": 3 * index,
            "appended_at": start
            + (index // 12 + rng.randrange(4)) * timedelta(hours=0.5),
            "payload": _generate_payload(rng, event),
        }
        for index, event in enumerate(source_events[300:])
    ]
    rng.shuffle(messages)
    return {
        "fact_eventos": facts,
        "dim_productos": [
            _generate_product(rng, product_id) for product_id in (-7, *range(1, 24), 99)
        ],
        "dim_usuarios": [{"user_id": user_id} for user_id in (*range(1, 35), 777)],
        "csv_events": csv_rows,
        "topic_messages": messages,
    }
