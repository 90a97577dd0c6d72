"""Reproducible generation of a related shop data set at any size.

Every random draw is a hash of ``(seed, column tag, row id)`` mapped to
``[0, 1)``, so a row's values do not depend on partitioning, task order or
retries, and the same seed and ``as_of`` always give the same tables.  Ids
are hashes of the row id laid out as UUIDs, so a child row computes its
parent's id (an order's customer, a line's product) without a join.

The shapes: starting loyalty tiers weighted
.55/.25/.15/.05; order statuses .10/.25/.45/.15/.05 (pending, shipped,
delivered, cancelled, returned); channels .20/.10/.25/.25/.10/.10 (email,
sms, social, paid search, affiliate, organic); a coupon on 60% of orders;
one to four lines per order, quantities one to four, a 10% unit discount on a
quarter of lines and a line tax rate of .05, .07 or .08; prices 10-600, stock
50-500 and two thirds of products active; random times up to 1095 days, 23
hours and 59 minutes before ``as_of``.  Derived columns use the business rules
in :mod:`shopfloor.operators.derive`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators import derive
from shopfloor.schema import (ACTORS, CHANNELS, LOYALTY_TIERS, MONEY, ORDER_STATUSES, RATE,
                              SPECS)

AS_OF = dt.datetime(2026, 7, 1)
SEED = 42
SPAN_DAYS = 1095

TIER_WEIGHTS = (0.55, 0.25, 0.15, 0.05)
STATUS_WEIGHTS = (0.10, 0.25, 0.45, 0.15, 0.05)
CHANNEL_WEIGHTS = (0.20, 0.10, 0.25, 0.25, 0.10, 0.10)
COUPON_SHARE = 0.6
DISCOUNT_SHARE = 0.25
DISCOUNT_RATE = 0.1
LINE_TAX_RATES = ("0.05", "0.07", "0.08")
MAX_LINES = 4
MAX_QUANTITY = 4
ACTIVE_SHARE = 2 / 3
MID_SEASON_RESTOCK_SHARE = 0.3

# Word lists for generated text (this project's own).
FIRST_NAMES = ("Ada", "Bram", "Cleo", "Dario", "Esme", "Felix", "Greta", "Hugo", "Ines", "Jonah",
               "Kira", "Leon", "Maya", "Nils", "Opal", "Pavel")
LAST_NAMES = ("Arden", "Bishop", "Calder", "Dunmore", "Ellery", "Fairbank", "Gault", "Hale",
              "Ingram", "Jessop", "Kerr", "Lowry", "Marsh", "Norwood", "Oakes", "Prior")
EMAIL_DOMAINS = ("mail.example", "post.example", "inbox.example", "letters.example")
CATEGORIES = ("kitchen", "garden", "office", "outdoor", "toys")
BRANDS = {"kitchen": ("Copperleaf", "Saltmill", "Brisket & Co"),
          "garden": ("Fernway", "Loamly", "Greenhollow"),
          "office": ("Inkwell", "Paperstack", "Deskline"),
          "outdoor": ("Trailmark", "Ridgeback", "Campfire"),
          "toys": ("Tumble", "Marblebox", "Kitewing")}
NAME_WORDS = (("Everyday", "Compact", "Heavy", "Nimble", "Classic"),
              ("Kettle", "Trowel", "Notebook", "Lantern", "Puzzle"))
STATES = {"NB": ("Millford", "Ashby"), "SA": ("Harlow", "Kestrel Bay"),
          "WB": ("Dunmere", "Orchard Hill"), "EL": ("Brightwater", "Stonecross")}
STREETS = ("Halden Way", "Marrow St", "Yarrow Ave", "Quillon St", "Birch Rd")
COUNTRIES = ("US", "CA", "GB")
COUPONS = ("WELCOME5", "SPRING10", "VIP15")
NOTES = {"initial": "initial receipt", "sale": "order fulfilment", "mid": "seasonal top-up"}


# -- draws -------------------------------------------------------------------

def uniform(seed: int, tag: str, *ids: Column | str) -> Column:
    """A deterministic draw in [0, 1) from the seed, a column tag and row ids."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), *ids)
    return h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2 ** 63))


def integer(seed: int, tag: str, lo: int, hi: int, *ids: Column | str) -> Column:
    """A deterministic integer in [lo, hi]."""
    return (F.lit(lo) + F.floor(uniform(seed, tag, *ids) * (hi - lo + 1))).cast("bigint")


def pick(values: tuple, u: Column) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.floor(u * len(values)) + 1).cast("int"))


def weighted(values: tuple, weights: tuple, u: Column) -> Column:
    out, acc = None, 0.0
    for v, w in zip(values, weights):
        acc += w
        cond = u < F.lit(acc)
        out = F.when(cond, F.lit(v)) if out is None else out.when(cond, F.lit(v))
    return out.otherwise(F.lit(values[-1]))


def uuid_of(seed: int, tag: str, *ids: Column | str) -> Column:
    """A UUID-layout id (version 4 and variant digits fixed) hashed from the row id."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(tag), *[F.col(i) if isinstance(i, str)
                                                               else i for i in ids]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("4"), F.substring(h, 14, 3)),
                       F.concat(F.lit("a"), F.substring(h, 18, 3)), F.substring(h, 21, 12))


def random_time(seed: int, tag: str, as_of: dt.datetime, *ids: Column | str) -> Column:
    back = F.make_dt_interval(integer(seed, tag + ":d", 0, SPAN_DAYS, *ids),
                              integer(seed, tag + ":h", 0, 23, *ids),
                              integer(seed, tag + ":m", 0, 59, *ids), F.lit(0))
    return wall_clock(as_of) - back


def wall_clock(t: dt.datetime) -> Column:
    """A zone-less timestamp literal (a Python datetime literal would pass through a zone)."""
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")


def _ids(spark: SparkSession, n: int) -> DataFrame:
    return spark.range(0, n).withColumnRenamed("id", "gid")


# -- tables --------------------------------------------------------------------

def generate_customers(spark: SparkSession, n: int, seed: int = SEED,
                       as_of: dt.datetime = AS_OF) -> DataFrame:
    """Customers with names, email, phone, creation time, opt-in and a starting tier.

    ``lifetime_value_bucket`` starts as ``medium``; :func:`generate_store` sets
    the final bucket and tier from spend.
    """
    g = "gid"
    first = pick(FIRST_NAMES, uniform(seed, "first", g))
    last = pick(LAST_NAMES, uniform(seed, "last", g))
    email = F.concat(F.lower(first), F.lit("."), F.lower(last),
                     integer(seed, "email_n", 10, 999, g).cast("string"), F.lit("@"),
                     pick(EMAIL_DOMAINS, uniform(seed, "email_d", g)))
    phone = F.format_string("555-%04d-%04d", integer(seed, "ph1", 100, 999, g),
                            integer(seed, "ph2", 1000, 9999, g))
    return _ids(spark, n).select(
        g, uuid_of(seed, "customer", g).alias("customer_id"), first.alias("first_name"),
        last.alias("last_name"), email.alias("email"), phone.alias("phone"),
        random_time(seed, "c_created", as_of, g).alias("created_at"),
        (uniform(seed, "optin", g) < 0.5).alias("marketing_opt_in"),
        weighted(LOYALTY_TIERS, TIER_WEIGHTS, uniform(seed, "tier", g)).alias("loyalty_tier"),
        F.lit("medium").alias("lifetime_value_bucket"))


def generate_products(spark: SparkSession, n: int, seed: int = SEED,
                      as_of: dt.datetime = AS_OF) -> DataFrame:
    """A catalogue: uniform category, one of its three brands, price, stock and flag."""
    g = "gid"
    category = pick(CATEGORIES, uniform(seed, "category", g))
    brand_of = F.create_map(*[x for c in CATEGORIES for x in (F.lit(c), F.array(*map(F.lit,
                                                                                    BRANDS[c])))])
    brand = F.element_at(brand_of[category],
                         (F.floor(uniform(seed, "brand", g) * 3) + 1).cast("int"))
    name = F.concat(pick(NAME_WORDS[0], uniform(seed, "n1", g)), F.lit(" "),
                    pick(NAME_WORDS[1], uniform(seed, "n2", g)))
    price = (F.lit(10) + uniform(seed, "price", g) * 590).cast("decimal(20,6)")
    return _ids(spark, n).select(
        g, uuid_of(seed, "product", g).alias("product_id"), name.alias("name"),
        category.alias("category"), brand.alias("brand"),
        F.round(price, 2).cast(MONEY).alias("price"),
        random_time(seed, "p_created", as_of, g).alias("created_at"),
        integer(seed, "stock", 50, 500, g).alias("inventory_count"),
        (uniform(seed, "active", g) < ACTIVE_SHARE).alias("active_flag"))


def _order_heads(spark: SparkSession, n: int, n_customers: int, seed: int,
                 as_of: dt.datetime) -> DataFrame:
    g = "gid"
    state = pick(tuple(STATES), uniform(seed, "state", g))
    city_of = F.create_map(*[x for s in STATES for x in (F.lit(s), F.array(*map(F.lit,
                                                                              STATES[s])))])
    city = F.element_at(city_of[state], (F.floor(uniform(seed, "city", g) * 2) + 1).cast("int"))
    customer_gid = F.floor(uniform(seed, "buyer", g) * n_customers).cast("bigint")
    coupon = F.when(uniform(seed, "coupon", g) < COUPON_SHARE,
                    pick(COUPONS, uniform(seed, "coupon_code", g))).otherwise(F.lit(""))
    return _ids(spark, n).select(
        g, uuid_of(seed, "order", g).alias("order_id"),
        uuid_of(seed, "customer", customer_gid).alias("customer_id"),
        random_time(seed, "o_date", as_of, g).alias("order_date"),
        weighted(ORDER_STATUSES, STATUS_WEIGHTS, uniform(seed, "status", g)).alias("order_status"),
        F.concat(integer(seed, "house", 100, 9999, g).cast("string"), F.lit(" "),
                 pick(STREETS, uniform(seed, "street", g))).alias("shipping_address"),
        city.alias("shipping_city"), state.alias("shipping_state"),
        F.lpad(integer(seed, "zip", 0, 99999, g).cast("string"), 5, "0")
        .alias("shipping_postal_code"),
        pick(COUNTRIES, uniform(seed, "country", g)).alias("shipping_country"),
        F.round((uniform(seed, "ship", g) * 25).cast("decimal(20,6)"), 2).cast(MONEY)
        .alias("shipping_cost"),
        coupon.alias("coupon_code"),
        weighted(CHANNELS, CHANNEL_WEIGHTS, uniform(seed, "channel", g))
        .alias("acquisition_channel"))


def generate_order_items(orders: DataFrame, products: DataFrame, n_products: int,
                         seed: int = SEED) -> DataFrame:
    """One to four lines per order, priced from the catalogue.

    ``orders`` needs ``gid`` and ``order_id``.  The line's product is drawn by
    index, its id computed by hash; the catalogue join brings the price.
    """
    k = integer(seed, "lines", 1, MAX_LINES, "gid")
    lines = orders.select("gid", "order_id", F.explode(F.sequence(F.lit(1), k)).alias("line"))
    pgid = F.floor(uniform(seed, "line_product", "gid", "line") * n_products).cast("bigint")
    lines = lines.select(
        "order_id", uuid_of(seed, "line", "gid", "line").alias("order_item_id"),
        uuid_of(seed, "product", pgid).alias("product_id"),
        integer(seed, "qty", 1, MAX_QUANTITY, "gid", "line").alias("quantity"),
        (uniform(seed, "discounted", "gid", "line") < DISCOUNT_SHARE).alias("_disc"),
        pick(LINE_TAX_RATES, uniform(seed, "line_tax", "gid", "line")).cast(RATE)
        .alias("tax_rate"))
    priced = lines.join(products.select("product_id", F.col("price").alias("unit_price")),
                        "product_id")
    discount = F.when(F.col("_disc"), F.round(F.col("unit_price") * DISCOUNT_RATE, 2)) \
        .otherwise(F.lit(0)).cast(MONEY)
    priced = priced.withColumn("discount_amount", discount)
    line_total = F.round(F.col("quantity") * (F.col("unit_price") - F.col("discount_amount")),
                         2).cast(MONEY)
    return priced.select("order_item_id", "order_id", "product_id", "quantity", "unit_price",
                         "discount_amount", line_total.alias("line_total"), "tax_rate")


def generate_orders(spark: SparkSession, n: int, n_customers: int, products: DataFrame,
                    n_products: int, seed: int = SEED, as_of: dt.datetime = AS_OF
                    ) -> tuple[DataFrame, DataFrame]:
    """Orders and their lines; totals and running sentiment derived from them.

    Subtotal sums the lines, tax is the flat 8.25% rounded half-up, and the
    sentiment follows each customer's running share of cancelled or returned
    orders in generation order.
    """
    heads = _order_heads(spark, n, n_customers, seed, as_of)
    items = generate_order_items(heads, products, n_products, seed)
    sums = items.groupBy("order_id").agg(F.sum("line_total").alias("_sub"))
    with_totals = (heads.join(sums, "order_id", "left")
                   .withColumn("subtotal", F.coalesce("_sub", F.lit(0)).cast(MONEY))
                   .withColumn("tax_amount",
                               F.round(F.col("subtotal") * F.lit(derive.FLAT_TAX_RATE), 2)
                               .cast(MONEY))
                   .withColumn("total_amount", (F.col("subtotal") + F.col("shipping_cost")
                                                + F.col("tax_amount")).cast(MONEY)))
    mood = derive.running_sentiment(with_totals.select("order_id", "customer_id", "gid",
                                                       "order_status"),
                                    order_by=("gid", "order_id"),
                                    bucket=F.floor(F.col("gid") / 10_000))
    orders = (with_totals.join(mood.select("order_id",
                                           F.col("derived_sentiment").alias("customer_sentiment")),
                               "order_id")
              .select(*SPECS["shop_orders"].columns))
    return orders, items


def generate_stock_events(products: DataFrame, items: DataFrame, seed: int = SEED,
                          as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per product: a first receipt, sales scaled to units sold and maybe a top-up.

    The first restock (100-400) lands 5-30 days before the product's creation;
    ``max(3, units_sold // 5)`` sales of one to five units fall 1-1095 days
    after creation, capped at ``as_of``; 30% of products get a 20-80 unit
    restock at a random time.
    """
    sold = derive.product_units_sold(products, items)
    p = products.select("gid", "product_id", "created_at").join(sold, "product_id")
    first = p.select(
        uuid_of(seed, "ev_first", "gid").alias("event_id"), "product_id",
        F.lit("restock").alias("event_type"),
        integer(seed, "first_qty", 100, 400, "gid").alias("quantity_change"),
        (F.col("created_at") - F.make_dt_interval(integer(seed, "first_back", 5, 30, "gid")))
        .alias("event_timestamp"),
        F.lit(NOTES["initial"]).alias("note"),
        pick(ACTORS, uniform(seed, "first_actor", "gid")).alias("actor"))
    n_sales = F.greatest(F.lit(3), F.floor(F.col("units_sold") / 5)).cast("int")
    sales = p.select("gid", "product_id", "created_at",
                     F.explode(F.sequence(F.lit(1), n_sales)).alias("k"))
    sale_time = F.least(F.col("created_at") + F.make_dt_interval(
        integer(seed, "sale_day", 1, SPAN_DAYS, "gid", "k")), wall_clock(as_of))
    sales = sales.select(
        uuid_of(seed, "ev_sale", "gid", "k").alias("event_id"), "product_id",
        F.lit("sale").alias("event_type"),
        (-integer(seed, "sale_qty", 1, 5, "gid", "k")).alias("quantity_change"),
        sale_time.alias("event_timestamp"), F.lit(NOTES["sale"]).alias("note"),
        pick(ACTORS, uniform(seed, "sale_actor", "gid", "k")).alias("actor"))
    mid = (p.filter(uniform(seed, "mid", "gid") < MID_SEASON_RESTOCK_SHARE).select(
        uuid_of(seed, "ev_mid", "gid").alias("event_id"), "product_id",
        F.lit("restock").alias("event_type"),
        integer(seed, "mid_qty", 20, 80, "gid").alias("quantity_change"),
        random_time(seed, "mid_time", as_of, "gid").alias("event_timestamp"),
        F.lit(NOTES["mid"]).alias("note"),
        pick(ACTORS, uniform(seed, "mid_actor", "gid")).alias("actor")))
    return first.unionByName(sales).unionByName(mid)


def generate_store(spark: SparkSession, n_customers: int, n_products: int, n_orders: int,
                   seed: int = SEED, as_of: dt.datetime = AS_OF) -> dict[str, DataFrame]:
    """All five related tables; customers get their final bucket and tier from spend."""
    customers = generate_customers(spark, n_customers, seed, as_of)
    products = generate_products(spark, n_products, seed, as_of)
    orders, items = generate_orders(spark, n_orders, n_customers, products, n_products, seed,
                                    as_of)
    events = generate_stock_events(products, items, seed, as_of)
    seg = derive.segment_customers(customers, orders)
    final_customers = (customers.drop("loyalty_tier", "lifetime_value_bucket")
                       .join(seg.select("customer_id", "loyalty_tier", "lifetime_value_bucket"),
                             "customer_id")
                       .select(*SPECS["shop_customers"].columns))
    return {"shop_customers": final_customers,
            "shop_products": products.select(*SPECS["shop_products"].columns),
            "shop_orders": orders, "shop_order_items": items,
            "stock_events": events.withColumn("quantity_change",
                                              F.col("quantity_change").cast("bigint"))
            .select(*SPECS["stock_events"].columns)}

