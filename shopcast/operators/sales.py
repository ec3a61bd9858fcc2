"""Store analytics over the web store's orders and catalog.

Orders carry their creation time as ISO text and their items as JSON text; both are
parsed leniently (see :mod:`shopcast.functions.text`). Money is summed as exact
decimals and converted to doubles at the end, so totals do not depend on the order
in which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopcast.functions.text import (EMAIL_PATTERN, ITEMS, ITEMS_STATUS, digits_only,
                                     finite_or_zero, lenient_timestamp, lenient_utc_date, money,
                                     strip_blanks, with_items)
from shopcast.operators.ordering import positions
from shopcast.operators.scan import running_sum_and_min

# Store order statuses: pending, completed, cancelled.
PENDING, COMPLETED, CANCELLED = "Pendiente", "Completado", "Cancelado"
KNOWN_STATUSES = [PENDING, COMPLETED, CANCELLED]
UNKNOWN_ITEM_NAME = "Desconocido"


def lenient_orders(orders: DataFrame) -> DataFrame:
    """Orders with creation time (null when unreadable), total (0 when missing or not
    finite) and item count (0 when the items text is missing or malformed)."""
    return with_items(orders).select(F.col("id").alias("order_id"),
                                     lenient_timestamp("created_at").alias("created_ts"),
                                     finite_or_zero("total_amount").alias("total"),
                                     F.size(ITEMS).cast("int").alias("n_items"))


def with_created_date(orders: DataFrame, out: str = "created_date") -> DataFrame:
    return orders.withColumn(out, lenient_utc_date("created_at"))


def completed_sales(orders: DataFrame, monthly: bool = False) -> DataFrame:
    """Revenue and count of completed orders per UTC creation date (or year-month);
    orders with an unreadable creation time are left out."""
    dated = (with_created_date(orders.filter(F.col("status") == COMPLETED), "date")
             .filter(F.col("date").isNotNull()))
    key = F.date_format("date", "yyyy-MM").alias("year_month") if monthly else F.col("date")
    return (dated.groupBy(key)
            .agg(F.sum(money("total_amount")).cast("double").alias("revenue"),
                 F.count(F.lit(1)).alias("n_orders")))


def status_counts_fixed(orders: DataFrame, statuses: list[str], source: str) -> DataFrame:
    """One row per listed status with its exact-match count (0 allowed), in one pass."""
    counts = orders.agg(*[F.count_if(F.col("status") == s).alias(f"_{i}")
                          for i, s in enumerate(statuses)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(source).alias("source"), F.lit(s).alias("status"),
                 F.col(f"_{i}").alias("n_orders")) for i, s in enumerate(statuses)])))


def status_counts_all(orders: DataFrame, source: str) -> DataFrame:
    return (orders.groupBy("status").agg(F.count(F.lit(1)).alias("n_orders"))
            .select(F.lit(source).alias("source"), "status", "n_orders"))


def status_trend(orders: DataFrame) -> DataFrame:
    """Orders per UTC creation date and known status; unreadable dates are dropped."""
    return (with_created_date(orders.filter(F.col("status").isin(KNOWN_STATUSES)), "date")
            .filter(F.col("date").isNotNull())
            .groupBy("date", "status").agg(F.count(F.lit(1)).alias("n_orders")))


def orders_in_range(orders: DataFrame, start: str, end: str) -> DataFrame:
    dated = with_created_date(orders)
    return dated.filter(F.col("created_date").between(F.to_date(F.lit(start)),
                                                      F.to_date(F.lit(end))))


def executive_sheet(orders: DataFrame, start: str, end: str) -> DataFrame:
    """One sheet row per order created in [start, end] with its item count."""
    return (with_items(orders_in_range(orders, start, end))
            .select(F.col("id").alias("order_id"), "created_date", "status", "total_amount",
                    F.size(ITEMS).cast("int").alias("n_items")))


def executive_summary(sheet: DataFrame) -> DataFrame:
    st = F.col("status")
    return sheet.agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(st == PENDING).alias("n_pending"),
        F.count_if(st == COMPLETED).alias("n_completed"),
        F.count_if(st == CANCELLED).alias("n_cancelled"),
        F.coalesce(F.sum(F.when(st == COMPLETED, money("total_amount"))),
                   F.lit(0)).cast("double").alias("completed_revenue"),
        F.avg(money("total_amount")).cast("double").alias("mean_ticket"),
        F.coalesce(F.sum("n_items"), F.lit(0)).cast("bigint").alias("n_items"))


def store_kpis(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Product count, order count, pending count and completed revenue (one row)."""
    n_products = products.agg(F.count(F.lit(1)).alias("n_products"))
    order_kpis = orders.agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(F.col("status") == PENDING).alias("n_pending"),
        F.coalesce(F.sum(F.when(F.col("status") == COMPLETED, money("total_amount"))),
                   F.lit(0)).cast("double").alias("completed_revenue"))
    return n_products.crossJoin(order_kpis)


def ranked_top(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank 1..k (a top-k report)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_items_completed(orders: DataFrame, k: int = 10) -> DataFrame:
    """Units per item name over completed orders; missing names count as unknown."""
    # explode_outer plus a null filter: an inner explode would make Catalyst push a
    # non-empty-array filter below the parse and parse every row a second time.
    items = (with_items(orders.filter(F.col("status") == COMPLETED))
             .select(F.explode_outer(ITEMS).alias("it")).filter(F.col("it").isNotNull())
             .select(F.coalesce(F.col("it.name"), F.lit(UNKNOWN_ITEM_NAME)).alias("name"),
                     F.coalesce(F.col("it.quantity"), F.lit(0)).alias("quantity")))
    units = items.groupBy("name").agg(F.sum("quantity").cast("bigint").alias("units"))
    return ranked_top(units, [F.desc("units"), F.asc("name")], k).select("rank", "name", "units")


def recent_orders(orders: DataFrame, k: int = 5) -> DataFrame:
    """Newest orders as the store lists them: created_at text descending, then id."""
    return (ranked_top(orders, [F.desc("created_at"), F.asc("id")], k)
            .select("rank", F.col("id").alias("order_id"), "created_at", "status",
                    "total_amount"))


def catalog_listing(products: DataFrame) -> DataFrame:
    """Every product with its position, newest first by the stored created_at text."""
    numbered = positions(products, [F.desc("created_at"), F.asc("id")])
    return numbered.select("position", F.col("id").alias("product_id"), "name", "price",
                           "stock", F.col("image_data").alias("image_url"))


def checkout_validation(orders: DataFrame) -> DataFrame:
    """Every failed checkout check of each order, and the phone as digits only."""
    name_ok = F.length(strip_blanks(F.coalesce(F.col("customer_name"), F.lit("")))) >= 3
    email_ok = F.coalesce(F.col("customer_email").rlike(EMAIL_PATTERN), F.lit(False))
    phone = digits_only("customer_phone")
    phone_ok = F.length(phone) >= 9
    addr_ok = F.length(strip_blanks(F.coalesce(F.col("shipping_address"), F.lit("")))) >= 10
    reasons = F.array_compact(F.array(
        F.when(~name_ok, F.lit("name")), F.when(~email_ok, F.lit("email")),
        F.when(~phone_ok, F.lit("phone")), F.when(~addr_ok, F.lit("address"))))
    return orders.select(F.col("id").alias("order_id"), reasons.alias("reasons"),
                         phone.alias("phone_digits")).select(
        "order_id", (F.size("reasons") == 0).alias("valid"), "reasons", "phone_digits")


def lookup_orders(orders: DataFrame, status: str = COMPLETED, start: str | None = None,
                  end: str | None = None, ids: DataFrame | None = None) -> DataFrame:
    """Orders by exact status and inclusive creation-date range, or by a table of ids
    (``ids`` with an ``order_id`` column; each matching order returned once)."""
    dated = with_created_date(orders)
    if ids is not None:
        chosen = dated.join(ids.select(F.col("order_id").alias("id")), on="id", how="left_semi")
    else:
        chosen = dated.filter(F.col("status") == status)
        if start is not None:
            chosen = chosen.filter(F.col("created_date") >= F.to_date(F.lit(start)))
        if end is not None:
            chosen = chosen.filter(F.col("created_date") <= F.to_date(F.lit(end)))
    return chosen.select(F.col("id").alias("order_id"), "status", "created_date", "total_amount")


def order_line_totals(orders: DataFrame) -> DataFrame:
    """Amount, units and line count of each order from its parsed items."""
    items = F.col(ITEMS)
    line_amount = F.aggregate(
        items, F.lit(0).cast("decimal(30,6)"),
        lambda acc, it: (acc + F.coalesce(money(it["price"]) * F.coalesce(it["quantity"], F.lit(0)),
                                           F.lit(0))).cast("decimal(30,6)"))
    units = F.aggregate(items, F.lit(0).cast("bigint"),
                        lambda acc, it: acc + F.coalesce(it["quantity"], F.lit(0)).cast("bigint"))
    amount = F.round(line_amount, 2)
    return with_items(orders).select(
        F.col("id").alias("order_id"), amount.cast("double").alias("amount"),
        units.alias("units"), F.size(items).cast("int").alias("n_lines"),
        F.col("total_amount").alias("stored_total"),
        F.coalesce(amount == F.round(money("total_amount"), 2), F.lit(False))
        .alias("total_matches"))


def order_items(orders: DataFrame) -> DataFrame:
    return with_items(orders).select(F.col("id").alias("order_id"),
                                     F.col(ITEMS_STATUS).alias("items_status"),
                                     F.col(ITEMS).alias("items"))


def shorten(col: Column, n: int) -> Column:
    return F.when(F.length(col) <= n, col).otherwise(F.concat(F.substring(col, 1, n), F.lit("...")))


def catalog_labels(products: DataFrame) -> DataFrame:
    """Stock band and badge, shortened descriptions and short ids of store products."""
    stock = F.col("stock")
    band = (F.when(stock > 10, F.lit("in_stock")).when(stock >= 1, F.lit("few_left"))
            .otherwise(F.lit("sold_out")))
    # Badges shown next to each product: green, yellow with the stock, red "sold out".
    badge = (F.when(stock > 10, F.concat(F.lit("🟢 Stock: "), stock.cast("string")))
             .when(stock >= 1, F.concat(F.lit("🟡 Stock: "), stock.cast("string")))
             .otherwise(F.lit("🔴 Agotado")))
    desc = F.col("description")
    return products.select(
        F.col("id").alias("product_id"), band.alias("stock_band"), badge.alias("stock_badge"),
        F.coalesce(shorten(desc, 40), F.lit("")).alias("short_desc_40"),
        F.coalesce(shorten(desc, 100), F.lit("Sin descripción")).alias("short_desc_100"),
        F.substring("id", 1, 13).alias("short_id"))


def product_by_name(products: DataFrame) -> DataFrame:
    """One product per exact name: the earliest created_at text, then the smallest id."""
    first = F.min(F.struct("created_at", "id", "stock"))
    return (products.groupBy("name").agg(first.alias("p"))
            .select("name", F.col("p.id").alias("product_id"), F.col("p.stock").alias("stock")))


def order_admission(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Admit or reject each order as a submission against the catalog.

    Item validation comes first (a missing name, quantity below 1 or negative price
    rejects the order at the first such item); then items are checked in order and
    the first with an unknown name or too little stock rejects it. Stock is never
    reserved across orders. Accepted orders (empty ones too) get the rounded total
    at the item prices.
    """
    exploded = with_items(orders).select(F.col("id").alias("order_id"),
                                         F.posexplode_outer(ITEMS).alias("pos", "it"))
    by_name = product_by_name(products)
    joined = exploded.join(by_name, exploded["it.name"] == by_name["name"], "left")
    it = F.col("it")
    invalid = (it.isNotNull() & (it["name"].isNull() | it["quantity"].isNull()
                                 | (it["quantity"] < 1) | it["price"].isNull()
                                 | (it["price"] < 0)))
    unknown = it.isNotNull() & F.col("product_id").isNull()
    short = it.isNotNull() & F.col("product_id").isNotNull() & (F.col("stock") < it["quantity"])
    failure = (F.when(unknown, F.lit("unknown_product"))
               .when(short, F.lit("insufficient_stock")))
    per_order = joined.groupBy("order_id").agg(
        F.min(F.when(invalid, F.col("pos"))).alias("first_invalid"),
        F.min(F.when(failure.isNotNull(), F.struct(F.col("pos"), failure.alias("why"))))
        .alias("first_failure"),
        F.sum(money(it["price"]) * it["quantity"]).alias("amount"))
    reason = (F.when(F.col("first_invalid").isNotNull(), F.lit("invalid_item"))
              .otherwise(F.col("first_failure.why")))
    failed = F.coalesce(F.col("first_invalid"), F.col("first_failure.pos"))
    accepted = reason.isNull()
    return per_order.select(
        "order_id", accepted.alias("accepted"), reason.alias("reason"),
        failed.cast("int").alias("failed_item"),
        F.when(accepted, F.round(F.coalesce(F.col("amount"), F.lit(0)), 2).cast("double"))
        .alias("total"))


def check_out(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Turn carts into orders, or say why one cannot be ordered.

    ``lines`` are the lines of the carts with the time each was ``created``. The first line of an
    unknown product or with too little stock rejects its cart; if there is none, the first with a
    quantity below 1 or a missing or negative price does. Stock is not reserved across carts.
    ``checked_out`` is the time of the cart's newest line.
    """
    catalog = products.select(F.col("id").alias("product_id"), "name", "stock")
    found = lines.join(catalog, "product_id", "left")
    missing = (F.when(F.col("stock").isNull(), "unknown_product")
               .when(F.col("stock") < F.col("quantity"), "insufficient_stock"))
    invalid = F.when((F.col("quantity") < 1) | F.col("price").isNull() | (F.col("price") < 0), "invalid_item")

    def first(reason: Column) -> Column:
        return F.min(F.when(reason.isNotNull(), F.struct("created", reason.alias("reason"), "product_id")))

    item = F.struct("name", F.col("quantity").cast("bigint").alias("quantity"), "price")
    carts = found.groupBy("cart_id").agg(
        F.coalesce(first(missing), first(invalid)).alias("failure"), F.max("created")["ts"].alias("checked_out"),
        F.sort_array(F.collect_list(F.struct("created", "product_id", item.alias("item")))).alias("lines"))
    accepted = F.col("failure").isNull()
    items = F.transform("lines", lambda line: line["item"])
    total = F.aggregate(items, F.lit(0.0), lambda a, i: a + i["price"] * i["quantity"])
    return carts.select("cart_id", accepted.alias("accepted"), F.col("failure.reason").alias("reason"),
                        F.col("failure.product_id").alias("failed_product"),
                        F.when(accepted, items).alias("items"), F.when(accepted, total).alias("total"), "checked_out")


def allocate_stock(orders: DataFrame, products: DataFrame) -> DataFrame:
    """What each pending order gets of the stock, oldest orders first.

    Orders queue by creation time, unreadable ones last. Of each product an order gets what the
    orders before it left, up to what it wants, and keeps that even if it cannot be shipped.
    Items of unknown products get nothing; items without a quantity of 1 or more do not count.
    ``can_ship`` says whether an order gets all it wants. The queue of a product that most orders
    hold is added up piece by piece over several tasks.
    """
    pending = with_items(orders.where(F.col("status") == PENDING)).select(
        F.col("id").alias("order_id"), lenient_timestamp("created_at").alias("created"), ITEMS)
    wanted = (pending.select("order_id", "created", F.explode(ITEMS).alias("item"))
              .where(F.col("item.quantity") >= 1)
              .groupBy("order_id", "created", F.col("item.name").alias("name"))
              .agg(F.sum("item.quantity").cast("bigint").alias("units")))
    # A name belongs to one product, so the units per name are those per product.
    known = (wanted.join(product_by_name(products), "name")
             .withColumn("unreadable", F.col("created").isNull()))
    queue = running_sum_and_min(known, "product_id", ["unreadable", "created", "order_id"], "units")
    left = F.greatest(F.col("stock"), F.lit(0)) - (F.col("running_sum") - F.col("units"))
    given = (queue.withColumn("given", F.greatest(F.least("units", left), F.lit(0)))
             .groupBy("order_id").agg(F.sum("given").alias("given")))
    total = wanted.groupBy("order_id").agg(F.sum("units").alias("wanted"))
    units, allocated = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("wanted", "given"))
    return (pending.select("order_id").join(total, "order_id", "left").join(given, "order_id", "left")
            .select("order_id", units.alias("units"), allocated.alias("allocated_units"),
                    (units - allocated).alias("missing_units"),
                    ((units > 0) & (units == allocated)).alias("can_ship")))


def stock_cover(products: DataFrame, current: DataFrame, orders: DataFrame,
                window_days: int = 30) -> DataFrame:
    """Days of stock left per product at its recent daily sales rate.

    ``current`` holds (product_id, current_stock) for products whose stock changed;
    the others keep their catalog stock. The rate is the positive item units of
    completed orders created in the ``window_days`` days that end on the newest
    completed order's creation date, divided by ``window_days``; items are matched to
    products by exact name. Cover is stock over rate, and null without recent sales.
    Units are summed per item name before the join to the catalog, so a name that
    carries most of the items still reaches the join as one row.
    """
    completed = orders.filter(F.col("status") == COMPLETED)
    end = completed.select(F.max(lenient_utc_date("created_at"))).first()[0]
    window_end = F.lit(end).cast("date")
    window_start = F.date_sub(window_end, window_days - 1)
    items = (with_items(completed.select("items", lenient_utc_date("created_at").alias("day")))
             .filter(F.col("day").between(window_start, window_end))
             .select(F.explode_outer(ITEMS).alias("it")).filter(F.col("it").isNotNull()))
    by_item = (items.filter(F.col("it.quantity") > 0)
               .groupBy(F.col("it.name").alias("name"))
               .agg(F.sum("it.quantity").cast("bigint").alias("units")))
    sold = by_item.join(product_by_name(products).select("name", "product_id"), "name")
    stock = F.coalesce(F.col("current_stock"), F.col("stock")).cast("bigint")
    units = F.coalesce(F.col("units"), F.lit(0)).cast("bigint")
    rate = units / F.lit(float(window_days))
    return (products.select(F.col("id").alias("product_id"), "name", "stock")
            .join(current, "product_id", "left")
            .join(sold.select("product_id", "units"), "product_id", "left")
            .select("product_id", "name", stock.alias("stock"), units.alias("units_recent"),
                    rate.alias("daily_rate"),
                    F.when(units > 0, stock / rate).alias("cover_days"),
                    window_start.alias("window_start"), window_end.alias("window_end")))
