"""A small marketplace dataset in which nearly every row is an edge case.

All names, addresses, documents and malformed text are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests.support import write_extract

TEXTS = [
    None,
    "",
    " padded ",
    'said "no", twice',
    "two\nlines",
    "back\\slash\\",
    "é🙏" * 70,
]
CITIES = [None, "", "Évreux", "EVREUX", "évreux", "evreux ", "Zürich", "Aalst"]
EMAILS = [None, "zoë@example.org", "ZOE@example.org", "zoe@example.org "]
VEHICLES = [
    None,
    "",
    "Bike",
    "\tBIKE ",
    "e-bike",
    "cargo  bike",
    "Car",
    "4x4 van",
    "émobile",
]
DISHES = [None, "Tofu-TOFU crêpe", "JALAPEÑO's 辣 2go", "🌶", "tofus", "Crêpe"]
BROKEN_JSON = [
    None,
    "",
    "{",
    '{"method":"card"} and more',
    "{'spicy':true}",
    "[]",
    "7",
    "null",
]
PREFERENCES = [
    '{"spicy":true,"favorite_cuisines":["a",null]}',
    '{"spicy": false, "favorite_cuisines": {"x": 1, "y": [2]}}',
    '{"spicy":null,"favorite_cuisines":null}',
    '{"spicy":"true","favorite_cuisines":"[1,2]"}',
    '{"spicy":1,"favorite_cuisines":[]}',
    '{"kids":{"spicy":true},"Spicy":true}',
]
TRANSACTIONS = [
    '{"method":"card"}',
    '{"ref":"R1","method":"wallet"}',
    '{"method": "cash"}',
    '{"method":"c\\u0061rd"}',
    '{"method":"Card"}',
    '{"method":""}',
    '{"method":null}',
    '{"retry":{"method":"card"}}',
]
ALLERGENS = [
    '{"spice_level":"hot"}',
    '{"spice_level":"Hot"}',
    '{"spice_level":null}',
    "{}",
    "{",
]
LABELS = [
    None,
    "",
    "<carrier>A</carrier><trackingNumber>T1</trackingNumber>",
    "<carrier>A</carrier><carrier>B</carrier><TRACKINGNUMBER>T2</TRACKINGNUMBER>",
    "<trackingNumber></trackingNumber><trackingNumber> T\n3 &amp;</trackingNumber>",
    '<CARRIER>A</CARRIER><trackingNumber kind="x">T4</trackingNumber>',
]
ENTRIES = [
    '{"item_id":%d,"qty":1}',
    '{"item_id":%d,"qty":3}',
    '{"qty":"02","item_id":"%d","note":"x"}',
    '{"item_id":%d,"qty":999999999}',
    '{"item_id":%d,"qty":2147483648}',
    '{"item_id":%d,"qty":2.0}',
    '{"item_id":%d,"qty":" 2"}',
    '{"item_id":%d,"qty":"-1"}',
    '{"ITEM_ID":%d,"qty":true}',
    "[%d]",
]
# Boundary values for the reporting windows, rush hours and a daylight saving time transition.
TIMESTAMPS = [
    datetime.fromisoformat(timestamp)
    for timestamp in (
        "2025-03-09 02:30:00",
        "2025-03-31 23:59:59",
        "2025-04-01 00:00:00",
        "2025-05-01 23:59:59",
        "2025-05-02 00:00:00",
        "2025-05-31 14:59:59",
        "2025-06-01 00:00:00",
        "2025-06-02 21:59:59",
        "2025-07-03 11:00:00",
    )
]
AMOUNTS = ["0.50", "-0.50", "10.01", "10.01", "33.33", "0", "99999.99"]


def write_edge_case_extract(output_dir, seed: int = 1) -> str:
    rng = random.Random(seed)
    choice = rng.choice

    def skewed_id(count: int) -> int:
        """Return hot key 1 a third of the time, otherwise a random ID that may match no row."""
        return 1 if rng.random() < 1 / 3 else rng.randint(1, count + 1)

    def generate_rows(count: int, make_row) -> list[dict]:
        return [make_row() for _ in range(count)]

    def with_duplicates(rows: list[dict], key: str | None = None) -> list[dict]:
        keyed_rows = (
            [{key: n, **row} for n, row in enumerate(rows, start=1)] if key else rows
        )
        return keyed_rows + keyed_rows[:1] * (len(rows) // 2) + keyed_rows[-3:]

    def make_delivery() -> dict:
        pickup = choice(TIMESTAMPS) + timedelta(seconds=rng.randint(-90, 900))
        dropoff = pickup + timedelta(seconds=choice([-80, 59, 80, 1800, 2400, 9000]))
        return {
            "order_id": skewed_id(90),
            "courier_id": skewed_id(10),
            "pickup_time": choice([None, *[pickup] * 5]),
            "dropoff_time": choice([None, *[dropoff] * 5]),
            "status": choice(
                ["delivered", "delivered", "DELIVERED", "Failed", "failed ", ""]
            ),
            "shipping_label_xml": choice(LABELS),
        }

    def make_items_json() -> str | None:
        templates = ENTRIES if rng.random() < 0.5 else ENTRIES[:3]
        entries = [choice(templates) % skewed_id(12) for _ in range(rng.randint(0, 3))]
        return choice(BROKEN_JSON) if rng.random() < 0.15 else f"[{','.join(entries)}]"

    order_item_keys = sorted({(skewed_id(90), skewed_id(12)) for _ in range(250)})
    return write_extract(
        output_dir,
        users=generate_rows(
            22,
            lambda: {
                "full_name": choice(["Ada Example"] * 20 + TEXTS),
                "role": choice(["customer"] * 9 + ["CUSTOMER", "courier", "customer "]),
                "created_at": choice([None, *TIMESTAMPS * 2]),
                **({"email": choice(EMAILS)} if rng.random() < 0.3 else {}),
            },
        ),
        customers=[
            {
                "customer_id": customer_id,
                "loyalty_status": choice(
                    ["Gold", "gold", "SILVER"] * 3 + [None, "Tin"]
                ),
                "preferences_json": choice(PREFERENCES * 3 + BROKEN_JSON),
            }
            for customer_id in (*range(1, 19), 23)
        ],
        addresses=generate_rows(
            40,
            lambda: {
                "customer_id": skewed_id(22),
                "city": choice(CITIES),
                "is_default": choice([None, 0, 0, 1, 1, 2]),
            },
        ),
        restaurants=generate_rows(
            9, lambda: {"rating_avg": choice([None, "4.50"]), "city": choice(CITIES)}
        ),
        menu_items=generate_rows(
            12,
            lambda: {
                "menu_id": (menu_id := rng.randint(1, 6)),
                "restaurant_id": menu_id,
                "menu_title": "Menu",
                "menu_is_active": menu_id % 3,
                "name": choice(DISHES),
                "description": choice(DISHES),
                "price": choice(AMOUNTS),
                "allergens_json": choice(ALLERGENS),
            },
        ),
        couriers=[
            {
                "user_id": skewed_id(22),
                "vehicle_type": vehicle,
                "license_no": choice("aAbc"),
            }
            for vehicle in ["Car", *VEHICLES]
        ],
        food_orders=generate_rows(
            90,
            lambda: {
                "customer_id": skewed_id(15),
                "restaurant_id": choice([skewed_id(6)] * 9 + [99]),
                "address_id": skewed_id(40),
                "order_time": choice(TIMESTAMPS),
                "status": choice(
                    ["delivered", "Delivered", "CANCELLED", "Placed", "placed ", ""]
                ),
                "delivery_fee": choice(["0", "3.99"]),
                "total": choice(AMOUNTS),
                "special_instructions": choice([*TEXTS, "side DOOR", "é" * 33000]),
            },
        ),
        order_items=with_duplicates(
            [
                {
                    "order_id": order_id,
                    "item_id": item_id,
                    "quantity": choice([1, 1, 2, 0, -1]),
                    "line_total": choice([*AMOUNTS, "99999999.99"]),
                }
                for order_id, item_id in order_item_keys
            ]
        ),
        payments=with_duplicates(
            generate_rows(
                70,
                lambda: {
                    "order_id": skewed_id(90),
                    "method": choice(["card", "UPI", "cheque"]),
                    "amount": choice(AMOUNTS),
                    "transaction_json": choice(TRANSACTIONS * 2 + BROKEN_JSON),
                },
            ),
            "payment_id",
        ),
        deliveries=generate_rows(110, make_delivery),
        reviews=with_duplicates(
            generate_rows(
                40,
                lambda: {
                    "order_id": skewed_id(90),
                    "customer_id": skewed_id(22),
                    "restaurant_id": choice([1, 1, 2, 3, 8, 99]),
                    "rating": choice([1, 2, 4, 5, 5, 0, -7, 11]),
                    "comments": choice(TEXTS),
                    "created_at": choice(TIMESTAMPS),
                    "sentiment_json": choice(BROKEN_JSON),
                },
            ),
            "review_id",
        ),
        order_requests=with_duplicates(
            generate_rows(
                80,
                lambda: {
                    "customer_id": choice([None, *[skewed_id(18)] * 9]),
                    "restaurant_id": skewed_id(9),
                    "address_id": skewed_id(40),
                    "items_json": make_items_json(),
                },
            ),
            "request_id",
        ),
    )
