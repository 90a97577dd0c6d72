"""Table specifications for the shop store.

Each stored table is declared once here: its Spark schema, primary key,
required (non-null) columns, enumerated domains, references to parent
tables and its time column.  Readers, writers, the text-typing rules and the
integrity checks are all driven from these specs, so a column is spelled in
exactly one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(6, 4)
TOTAL = T.DecimalType(38, 2)
TS = T.TimestampNTZType()

# Allowed values of the enumerated columns (case-sensitive).
LOYALTY_TIERS = ("bronze", "silver", "gold", "platinum")
LIFETIME_BUCKETS = ("low", "medium", "high")
ORDER_STATUSES = ("pending", "shipped", "delivered", "cancelled", "returned")
CHANNELS = ("email", "sms", "social", "paid_search", "affiliate", "organic")
SENTIMENTS = ("positive", "neutral", "negative")
EVENT_TYPES = ("restock", "sale", "return", "adjustment")
ACTORS = ("system", "warehouse_bot", "associate", "vendor")

# Order statuses that count as a bad outcome for sentiment and spend reports.
NEGATIVE_STATUSES = ("cancelled", "returned")


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``column`` of the child points at ``parent``'s key."""

    column: str
    parent: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: str
    optional: tuple[str, ...] = ()
    domains: dict[str, tuple[str, ...]] = field(default_factory=dict)
    references: tuple[Reference, ...] = ()
    time_column: str | None = None
    # Value used when the column is missing from a raw export altogether.
    absent_defaults: dict[str, object] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def required(self) -> list[str]:
        return [c for c in self.columns if c not in self.optional]

    def type_of(self, column: str) -> T.DataType:
        return self.schema[column].dataType


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


CUSTOMERS = TableSpec(
    name="shop_customers",
    schema=_struct(
        ("customer_id", T.StringType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("email", T.StringType()),
        ("phone", T.StringType()),
        ("created_at", TS),
        ("marketing_opt_in", T.BooleanType()),
        ("loyalty_tier", T.StringType()),
        ("lifetime_value_bucket", T.StringType()),
    ),
    key="customer_id",
    optional=("phone",),
    domains={"loyalty_tier": LOYALTY_TIERS, "lifetime_value_bucket": LIFETIME_BUCKETS},
    time_column="created_at",
    absent_defaults={"phone": None, "marketing_opt_in": False},
)

PRODUCTS = TableSpec(
    name="shop_products",
    schema=_struct(
        ("product_id", T.StringType()),
        ("name", T.StringType()),
        ("category", T.StringType()),
        ("brand", T.StringType()),
        ("price", MONEY),
        ("created_at", TS),
        ("inventory_count", T.LongType()),
        ("active_flag", T.BooleanType()),
    ),
    key="product_id",
    time_column="created_at",
    absent_defaults={"active_flag": True},
)

ORDERS = TableSpec(
    name="shop_orders",
    schema=_struct(
        ("order_id", T.StringType()),
        ("customer_id", T.StringType()),
        ("order_date", TS),
        ("order_status", T.StringType()),
        ("shipping_address", T.StringType()),
        ("shipping_city", T.StringType()),
        ("shipping_state", T.StringType()),
        ("shipping_postal_code", T.StringType()),
        ("shipping_country", T.StringType()),
        ("subtotal", MONEY),
        ("shipping_cost", MONEY),
        ("tax_amount", MONEY),
        ("total_amount", MONEY),
        ("coupon_code", T.StringType()),
        ("acquisition_channel", T.StringType()),
        ("customer_sentiment", T.StringType()),
    ),
    key="order_id",
    optional=("coupon_code",),
    domains={
        "order_status": ORDER_STATUSES,
        "acquisition_channel": CHANNELS,
        "customer_sentiment": SENTIMENTS,
    },
    references=(Reference("customer_id", "shop_customers"),),
    time_column="order_date",
    absent_defaults={"coupon_code": ""},
)

ORDER_ITEMS = TableSpec(
    name="shop_order_items",
    schema=_struct(
        ("order_item_id", T.StringType()),
        ("order_id", T.StringType()),
        ("product_id", T.StringType()),
        ("quantity", T.LongType()),
        ("unit_price", MONEY),
        ("discount_amount", MONEY),
        ("line_total", MONEY),
        ("tax_rate", RATE),
    ),
    key="order_item_id",
    references=(Reference("order_id", "shop_orders"), Reference("product_id", "shop_products")),
)

STOCK_EVENTS = TableSpec(
    name="stock_events",
    schema=_struct(
        ("event_id", T.StringType()),
        ("product_id", T.StringType()),
        ("event_type", T.StringType()),
        ("quantity_change", T.LongType()),
        ("event_timestamp", TS),
        ("note", T.StringType()),
        ("actor", T.StringType()),
    ),
    key="event_id",
    optional=("note",),
    domains={"event_type": EVENT_TYPES, "actor": ACTORS},
    references=(Reference("product_id", "shop_products"),),
    time_column="event_timestamp",
    absent_defaults={"note": None},
)

CUSTOMER_KPIS = TableSpec(
    name="customer_kpis",
    schema=_struct(
        ("customer_id", T.StringType()),
        ("total_orders", T.LongType()),
        ("first_order_date", TS),
        ("last_order_date", TS),
        ("gross_revenue", TOTAL),
        ("discount_total", TOTAL),
        ("net_revenue", TOTAL),
        ("avg_order_value", T.DoubleType()),
        ("dominant_channel", T.StringType()),
        ("sentiment_score", T.DoubleType()),
    ),
    key="customer_id",
    optional=("first_order_date", "last_order_date", "avg_order_value", "dominant_channel",
              "sentiment_score"),
    references=(Reference("customer_id", "shop_customers"),),
)

# Load order: parents before children.
STORE_TABLES: tuple[TableSpec, ...] = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, STOCK_EVENTS)
SPECS: dict[str, TableSpec] = {s.name: s for s in STORE_TABLES + (CUSTOMER_KPIS,)}

# Raw text exports of the next batch, by the stored table they feed.
INBOUND_OF: dict[str, str] = {
    "shop_customers": "inbound_customers",
    "shop_products": "inbound_products",
    "shop_orders": "inbound_orders",
    "shop_order_items": "inbound_order_items",
    "stock_events": "inbound_stock_events",
}
INBOUND_TABLES: tuple[str, ...] = tuple(INBOUND_OF.values())
STORED_OF: dict[str, str] = {v: k for k, v in INBOUND_OF.items()}
