"""Cleaning of raw invoice lines: repeats, incomplete rows, invalid sales.

The rules, in the order the demand build applies them:

1. *dedup*    rows equal in the eight business columns count once (``loaded_at`` ignored);
2. *missing*  rows with a null Description, CustomerID, UnitPrice, InvoiceDate or Quantity go;
3. *invalid*  only Quantity > 0, UnitPrice > 0 and invoices not starting with upper-case
              ``C`` (cancellations) stay.

Deduplication is an aggregation, so Spark combines copies map-side before the shuffle:
a group of copies holding a third of the table costs one row per map task, not one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopcast.sources.tables import INVOICE_BUSINESS_COLUMNS

REQUIRED_VALUES = ["Description", "CustomerID", "UnitPrice", "InvoiceDate", "Quantity"]

# Quarantine reasons, in the order they are listed on a rejected line.
REASONS = ["repeat", "missing_description", "missing_customer", "missing_price",
           "missing_date", "missing_quantity", "non_positive_quantity",
           "non_positive_price", "cancelled"]


def dedup_lines(lines: DataFrame) -> DataFrame:
    """Keep one row of each group equal in the eight business columns."""
    return lines.select(*INVOICE_BUSINESS_COLUMNS).dropDuplicates()


def price_missing() -> Column:
    """A null price, or NaN (which a spreadsheet export means as an empty cell)."""
    return F.col("UnitPrice").isNull() | F.isnan("UnitPrice")


def is_complete() -> Column:
    """Every required value present; written as plain null checks so that Spark can
    push them into the Parquet scan."""
    present = F.col(REQUIRED_VALUES[0]).isNotNull()
    for c in REQUIRED_VALUES[1:]:
        present = present & F.col(c).isNotNull()
    return present & ~F.isnan("UnitPrice")


def is_valid_sale() -> Column:
    """Positive quantity and price, and not a cancellation invoice.

    A null invoice number is kept (``startswith`` of null is null, coalesced to false).
    """
    cancelled = F.coalesce(F.col("InvoiceNo").startswith("C"), F.lit(False))
    return (F.col("Quantity") > 0) & (F.col("UnitPrice") > 0) & ~cancelled


def drop_incomplete(lines: DataFrame) -> DataFrame:
    return lines.filter(is_complete())


def valid_sales(lines: DataFrame) -> DataFrame:
    return lines.filter(is_valid_sale())


def clean_lines(lines: DataFrame) -> DataFrame:
    """The clean invoice lines: deduplicated, complete and valid."""
    return valid_sales(drop_incomplete(dedup_lines(lines)))


def rule_reasons(repeat: Column | None = None) -> Column:
    """Array of every failed rule of a line, in :data:`REASONS` order.

    A null (or NaN) value is reported as missing and never also as non-positive.
    """
    checks = [
        (repeat if repeat is not None else F.lit(False), "repeat"),
        (F.col("Description").isNull(), "missing_description"),
        (F.col("CustomerID").isNull(), "missing_customer"),
        (price_missing(), "missing_price"),
        (F.col("InvoiceDate").isNull(), "missing_date"),
        (F.col("Quantity").isNull(), "missing_quantity"),
        (F.coalesce(F.col("Quantity") <= 0, F.lit(False)), "non_positive_quantity"),
        (F.coalesce((F.col("UnitPrice") <= 0) & ~F.isnan("UnitPrice"), F.lit(False)),
         "non_positive_price"),
        (F.coalesce(F.col("InvoiceNo").startswith("C"), F.lit(False)), "cancelled"),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]))


def flag_repeats(lines: DataFrame, row_id: list[str], order_col: str = "loaded_at",
                 key_cols: list[str] | None = None) -> DataFrame:
    """Add ``repeat``: true for all but the first row of each group of equal rows.

    The first row of a group is the one with the smallest ``(order_col, *row_id)``,
    where ``row_id`` columns identify a physical row (file path and row index, say).
    The first rows are found by an aggregation (map-side combined, so a hot group of
    copies never lands whole in one task) and joined back on the unique row id, a key
    that cannot be skewed.
    """
    keys = key_cols or INVOICE_BUSINESS_COLUMNS
    first_key = F.struct(F.col(order_col), *[F.col(c) for c in row_id])
    firsts = (lines.groupBy(*keys).agg(F.min(first_key).alias("_first"))
              .select(*[F.col(f"_first.{c}").alias(c) for c in row_id])
              .withColumn("_is_first", F.lit(True)))
    return (lines.join(firsts, on=row_id, how="left")
            .withColumn("repeat", F.col("_is_first").isNull())
            .drop("_is_first"))


def quarantine_lines(lines_with_row_id: DataFrame, row_id: list[str]) -> DataFrame:
    """Every raw line with ``accepted`` and the array of all its failed rules."""
    flagged = flag_repeats(lines_with_row_id, row_id)
    return (flagged
            .withColumn("reasons", rule_reasons(F.col("repeat")))
            .withColumn("accepted", F.size("reasons") == 0))


# Types of the invoice-line columns after strict casting.
STRICT_TYPES = {"InvoiceDate": "timestamp", "CustomerID": "long", "Quantity": "long",
                "UnitPrice": "double"}


def strict_cast(lines: DataFrame) -> DataFrame:
    """Cast text columns of complete lines to their types, failing on bad input.

    A value that is present but does not cast raises an error whatever the session's
    ANSI setting. Customer and quantity texts such as ``17850.0`` go through double
    first and are truncated to whole numbers.
    """
    out = lines
    for c, t in STRICT_TYPES.items():
        raw = F.col(c)
        text = raw.cast("string")
        cast = text.try_cast("double").try_cast("long") if t == "long" else text.try_cast(t)
        failed = F.raise_error(F.concat(F.lit(f"unreadable {c}: "), text))
        out = out.withColumn(c, F.when(raw.isNotNull() & cast.isNull(), failed.cast(t))
                             .otherwise(cast))
    return out
