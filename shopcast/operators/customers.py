"""Who the customers are, and scores of what they bought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.functions.calendar import utc_date
from shopcast.functions.text import EMAIL_PATTERN, digits_only, money
from shopcast.operators.groups import connected_groups
from shopcast.operators.sales import COMPLETED
from shopcast.operators.scan import running_sum_and_min

MEASURES = ["recency", "frequency", "revenue"]
TOP_SCORE = 5
# A phone is compared by its last digits, so that a country code makes no difference.
PHONE_DIGITS = 9


def customer_scores(clean: DataFrame) -> DataFrame:
    """Recency, frequency and revenue of each customer, each scored from 1 to 5.

    A score is the share of all customers who are strictly worse, in fifths, so equal values get
    equal scores. Customers are counted per distinct value before the counts are added up in
    order, and all three measures share that one scan.
    """
    totals = clean.groupBy(F.col("CustomerID").alias("customer_id")).agg(
        F.max(utc_date("InvoiceDate")).alias("last_day"), F.countDistinct("InvoiceNo").alias("n_invoices"),
        F.round(F.sum(money("UnitPrice") * F.col("Quantity")), 2).cast("double").alias("revenue"))
    newest = totals.agg(F.max("last_day").alias("newest"), F.count(F.lit(1)).alias("n_customers"))
    # The newest day and the count are a single row.
    customers = totals.crossJoin(F.broadcast(newest)).withColumn("recency_days", F.datediff("newest", "last_day"))
    better = [-F.col("recency_days"), F.col("n_invoices"), F.col("revenue")]
    values = customers.select("customer_id", F.explode(F.array(*(
        F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value"))
        for name, value in zip(MEASURES, better)))).alias("of")).select("customer_id", "of.*")
    counts = values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
    worse = (running_sum_and_min(counts, "measure", ["value"], "n")
             .select("measure", "value", (F.col("running_sum") - F.col("n")).alias("worse")))
    ranked = values.join(worse, ["measure", "value"]).groupBy("customer_id").agg(*(
        F.max(F.when(F.col("measure") == name, F.col("worse"))).alias(name) for name in MEASURES))
    score = {name: (1 + F.floor(F.lit(TOP_SCORE) * F.col(f"r.{name}") / F.col("n_customers"))).cast("int")
             for name in MEASURES}
    return customers.alias("c").join(ranked.alias("r"), "customer_id").select(
        "customer_id", "recency_days", "n_invoices", "c.revenue",
        *(score[name].alias(f"{name}_score") for name in MEASURES))


def orders_by_contact(orders: DataFrame) -> DataFrame:
    """Each order with its e-mail, its phone and the ``person`` that both lead to.

    Orders that share an e-mail or a phone, directly or through other orders, have one person.
    Invalid e-mails and short phones are null and join nothing.
    """
    email = F.when(F.col("customer_email").rlike(EMAIL_PATTERN), F.lower("customer_email"))
    phone = F.when(F.length("digits") >= PHONE_DIGITS, F.substring("digits", -PHONE_DIGITS, PHONE_DIGITS))
    contacts = orders.withColumn("digits", digits_only("customer_phone")).select(
        F.col("id").alias("order_id"), "status", "total_amount", email.alias("email"), phone.alias("phone"))
    # No e-mail is all digits, so both kinds of contact can stand in one column.
    persons = connected_groups(contacts, "email", "phone")
    known = contacts.withColumn("contact", F.coalesce("email", "phone"))
    joined = known.join(persons.withColumnRenamed("value", "contact"), "contact", "left")
    own = F.concat(F.lit("order "), "order_id")
    return joined.select("order_id", "status", "total_amount", "email", "phone",
                         F.coalesce("smallest", "contact", own).alias("person"))


def customers_of_orders(orders: DataFrame) -> DataFrame:
    """One row per person of :func:`orders_by_contact`, named by the smallest order id."""
    revenue = F.sum(F.when(F.col("status") == COMPLETED, money("total_amount")))
    return orders.groupBy("person").agg(
        F.min("order_id").alias("customer_id"), F.sort_array(F.collect_set("email")).alias("emails"),
        F.sort_array(F.collect_set("phone")).alias("phones"), F.count(F.lit(1)).alias("n_orders"),
        F.coalesce(revenue.cast("double"), F.lit(0.0)).alias("completed_revenue"))
