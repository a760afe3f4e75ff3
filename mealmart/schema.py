"""Marketplace table definitions: columns in file order, with their constraints.

Readers, integrity checks, the loader and the warehouse all use these definitions.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
PRICE = DecimalType(8, 2)
MONEY_SUM = DecimalType(20, 2)
LONG_TEXT_BYTES = 65535

# Sentinel for a column that defaults to the insertion timestamp.
NOW = object()


@dataclass(frozen=True)
class Field:
    """A column and its constraints. For a foreign key, ``parent`` names the referenced table."""

    name: str
    type: DataType
    required: bool = True
    unique: bool = False
    parent: str | None = None
    values: tuple[str, ...] = ()
    minimum: int | None = None
    maximum: int | None = None
    max_chars: int | None = None
    max_bytes: int | None = None
    is_json: bool = False
    default: object = None


@dataclass(frozen=True)
class Table:
    """A table whose first ``key_size`` columns are its primary key.

    ``resent`` marks tables whose rows are known to be redelivered as exact duplicates.
    """

    name: str
    fields: tuple[Field, ...]
    key_size: int = 1
    resent: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key(self) -> list[str]:
        return self.columns[: self.key_size]

    @property
    def pointers(self) -> dict[str, str]:
        """Mapping from each foreign key column to the table it references."""
        return {field.name: field.parent for field in self.fields if field.parent}

    @property
    def parents(self) -> set[str]:
        return set(self.pointers.values())

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


def _id(name: str, parent: str | None = None, **constraints) -> Field:
    return Field(name, LongType(), parent=parent, **constraints)


def _integer(name: str, **constraints) -> Field:
    return Field(name, IntegerType(), **constraints)


def _time(name: str, **constraints) -> Field:
    return Field(name, TimestampNTZType(), **constraints)


def _text(name: str, max_chars: int, **constraints) -> Field:
    return Field(name, StringType(), max_chars=max_chars, **constraints)


def _long_text(name: str) -> Field:
    return Field(name, StringType(), required=False, max_bytes=LONG_TEXT_BYTES)


def _enum(name: str, *values: str, **constraints) -> Field:
    return Field(name, StringType(), values=values, **constraints)


def _json(name: str) -> Field:
    return Field(name, StringType(), required=False, is_json=True)


USERS = Table(
    "users",
    (
        _id("user_id"),
        _text("full_name", 100),
        _text("email", 120, unique=True),
        _text("phone", 20, required=False),
        _enum("role", "customer", "restaurant_owner", "courier", "admin"),
        _time("created_at", default=NOW),
    ),
)

CUSTOMERS = Table(
    "customers",
    (
        _id("customer_id", "users"),
        _enum(
            "loyalty_status", "Bronze", "Silver", "Gold", "Platinum", default="Bronze"
        ),
        _json("preferences_json"),
    ),
)

ADDRESSES = Table(
    "addresses",
    (
        _id("address_id"),
        _id("customer_id", "customers"),
        _text("address_line", 120),
        _text("city", 60),
        _text("province", 10),
        _text("postal_code", 10),
        _text("country", 60),
        Field("latitude", DecimalType(9, 6), required=False),
        Field("longitude", DecimalType(9, 6), required=False),
        _integer("is_default", default=0),
    ),
)

RESTAURANTS = Table(
    "restaurants",
    (
        _id("restaurant_id"),
        _id("owner_user_id", "users"),
        _text("name", 120),
        _text("cuisine_type", 40),
        _text("phone", 20, required=False),
        _text("city", 60, required=False),
        Field("rating_avg", DecimalType(3, 2), required=False),
        _json("hours_json"),
    ),
)

MENUS = Table(
    "menus",
    (
        _id("menu_id"),
        _id("restaurant_id", "restaurants"),
        _text("title", 80),
        _integer("is_active", default=1),
        _time("created_at", default=NOW),
    ),
)

DISHES = Table(
    "menu_items",
    (
        _id("item_id"),
        _id("menu_id", "menus"),
        _text("name", 120),
        _text("description", 255, required=False),
        Field("price", PRICE),
        _integer("calories", required=False),
        _integer("is_veg", default=0),
        _json("allergens_json"),
    ),
)

# Extracts have no menus table: menu columns are denormalized onto each dish under these names.
MENU_COLUMNS_ON_DISH = {
    "restaurant_id": "restaurant_id",
    "title": "menu_title",
    "is_active": "menu_is_active",
    "created_at": "menu_created_at",
}

MENU_ITEMS = Table(
    "menu_items",
    (
        *(replace(field, parent=None) for field in DISHES.fields),
        *(
            replace(MENUS.field(column), name=alias)
            for column, alias in MENU_COLUMNS_ON_DISH.items()
        ),
    ),
)

COURIERS = Table(
    "couriers",
    (
        _id("courier_id"),
        _id("user_id", "users"),
        _enum("vehicle_type", "Bike", "Car", "Scooter"),
        _text("license_no", 40, unique=True),
        Field("hired_at", DateType(), required=False),
        _integer("is_active", default=1),
    ),
)

ORDERS = Table(
    "food_orders",
    (
        _id("order_id"),
        _id("customer_id", "customers"),
        _id("restaurant_id", "restaurants"),
        _id("address_id", "addresses"),
        _time("order_time"),
        _enum(
            "status",
            "placed",
            "preparing",
            "out_for_delivery",
            "delivered",
            "cancelled",
        ),
        Field("subtotal", MONEY),
        Field("tax", MONEY),
        Field("delivery_fee", MONEY),
        Field("total", MONEY, minimum=0),
        _long_text("special_instructions"),
    ),
)

ORDER_ITEMS = Table(
    "order_items",
    (
        _id("order_id", "food_orders"),
        _id("item_id", "menu_items"),
        _integer("quantity", minimum=1),
        Field("unit_price", PRICE),
        Field("line_total", MONEY),
    ),
    key_size=2,
    resent=True,
)

PAYMENTS = Table(
    "payments",
    (
        _id("payment_id"),
        _id("order_id", "food_orders", unique=True),
        _enum("method", "card", "wallet", "cash", "upi"),
        Field("amount", MONEY),
        _enum("status", "paid", "refunded", "pending"),
        _json("transaction_json"),
    ),
    resent=True,
)

DELIVERIES = Table(
    "deliveries",
    (
        _id("delivery_id"),
        _id("order_id", "food_orders", unique=True),
        _id("courier_id", "couriers"),
        _time("pickup_time", required=False),
        _time("dropoff_time", required=False),
        _enum("status", "assigned", "picked_up", "delivered", "failed"),
        Field("distance_km", DecimalType(6, 2), required=False),
        _long_text("shipping_label_xml"),
    ),
)

REVIEWS = Table(
    "reviews",
    (
        _id("review_id"),
        _id("order_id", "food_orders"),
        _id("customer_id", "customers"),
        _id("restaurant_id", "restaurants"),
        _integer("rating", minimum=1, maximum=5),
        _text("comments", 255, required=False),
        _time("created_at", default=NOW),
        _json("sentiment_json"),
    ),
    resent=True,
)

ORDER_REQUESTS = Table(
    "order_requests",
    (
        _id("request_id"),
        _id("customer_id", "customers"),
        _id("restaurant_id", "restaurants"),
        _id("address_id", "addresses"),
        _json("items_json"),
        _time("requested_at"),
    ),
    resent=True,
)


def _by_name(*tables: Table) -> dict[str, Table]:
    return {table.name: table for table in tables}


_ENTITY_TABLES = (USERS, CUSTOMERS, ADDRESSES, RESTAURANTS, COURIERS)
_FACT_TABLES = (ORDERS, ORDER_ITEMS, PAYMENTS, DELIVERIES, REVIEWS)

# The extract and normalized layouts, each in dependency order (parents before children).
EXTRACT_TABLES = _by_name(*_ENTITY_TABLES, MENU_ITEMS, *_FACT_TABLES)
NORMALIZED_TABLES = _by_name(*_ENTITY_TABLES, MENUS, DISHES, *_FACT_TABLES)

# All tables that a job can look up by name.
INPUT_TABLES = EXTRACT_TABLES | _by_name(ORDER_REQUESTS)


def stored_schema(table: Table) -> StructType:
    """Return the warehouse schema, with order amounts widened to fit any sum of line items."""
    sum_columns = ("subtotal", "tax", "total") if table is ORDERS else ()
    return StructType(
        [
            StructField(f.name, MONEY_SUM if f.name in sum_columns else f.type)
            for f in table.fields
        ]
    )
