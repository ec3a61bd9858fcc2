"""Lenient parsing of text fields as typed by people or exported by the store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcast.functions.calendar import utc_date

# ISO-8601 date and time: T or a blank between them, optional fraction of up to six
# digits, optional UTC offset (Z or +hh:mm / -hh:mm).
ISO_TIMESTAMP_PATTERN = (r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})"
                         r"(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?$")

# E-mail shape accepted at checkout: local part, @, domain, dot, 2+ letter suffix.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"

ITEM_TYPE = T.StructType([T.StructField("name", T.StringType()),
                          T.StructField("quantity", T.IntegerType()),
                          T.StructField("price", T.DoubleType())])
ITEMS_TYPE = T.ArrayType(ITEM_TYPE)
# As written, quantities may have decimals.
_WRITTEN_ITEMS = "v array<struct<name string, quantity double, price double>>"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_blanks(col: Column | str) -> Column:
    """Remove leading and trailing white space (blanks, tabs, line breaks)."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def lenient_timestamp(col: Column | str) -> Column:
    """Parse ISO-8601 text as a UTC instant; anything else (other layouts, impossible
    dates, junk) is null. Offsets other than UTC are converted to UTC."""
    s = strip_blanks(col)
    part = [F.regexp_extract(s, ISO_TIMESTAMP_PATTERN, i) for i in range(1, 9)]
    year, month, day, hour, minute, second, fraction, offset = part
    secs = F.concat(second, F.lit("."), F.rpad(fraction, 6, "0")).cast("decimal(8,6)")
    local = F.try_make_timestamp(year.cast("int"), month.cast("int"), day.cast("int"),
                                 hour.cast("int"), minute.cast("int"), secs, F.lit("UTC"))
    sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = F.when(
        offset.rlike(r"^[+-]\d{2}:\d{2}$"),
        sign * (F.substring(offset, 2, 2).cast("int") * 60 + F.substring(offset, 5, 2).cast("int"))
    ).otherwise(F.lit(0))
    valid = s.rlike(ISO_TIMESTAMP_PATTERN) & (second.cast("int") < 60)
    utc = F.timestamp_micros(F.unix_micros(local) - offset_minutes.cast("long") * 60_000_000)
    return F.when(valid & local.isNotNull(), utc)


def lenient_utc_date(col: Column | str) -> Column:
    return utc_date(lenient_timestamp(col))


def finite_or_zero(col: Column | str) -> Column:
    """A number, or 0 when it is null, NaN or infinite."""
    c = _c(col)
    bad = c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    return F.when(bad, F.lit(0.0)).otherwise(c)


def items_json(col: Column | str) -> Column:
    """The JSON array in a text, or null if anything else stands there.

    The text is parsed as the only field of an object, so whatever follows the array is an error.
    A quantity that is no whole number is null.
    """
    wrapped = F.concat(F.lit('{"v":'), _c(col), F.lit("}"))
    written = F.from_json(wrapped, _WRITTEN_ITEMS, {"allowSingleQuotes": "false"})["v"]
    alone = F.json_object_keys(wrapped) == F.array(F.lit("v"))
    return F.transform(F.when(alone, written), lambda x: F.when(x.isNotNull(), F.struct(
        x["name"].alias("name"),
        F.when(x["quantity"] == F.rint(x["quantity"]), x["quantity"].try_cast("int")).alias("quantity"),
        x["price"].alias("price"))))


def items_status(col: Column | str, parsed: Column | str | None = None) -> Column:
    """null_text, empty_text, malformed (not a JSON array of objects) or ok.

    ``parsed`` is the text already parsed (see :func:`with_items`);
    without it the text is parsed here."""
    text = _c(col)
    parsed = items_json(text) if parsed is None else _c(parsed)
    is_array = strip_blanks(text).startswith("[")
    has_null_item = F.coalesce(F.exists(parsed, lambda x: x.isNull()), F.lit(False))
    return (F.when(text.isNull(), F.lit("null_text"))
            .when(strip_blanks(text) == "", F.lit("empty_text"))
            .when(parsed.isNull() | ~is_array | has_null_item, F.lit("malformed"))
            .otherwise(F.lit("ok")))


def parse_items(col: Column | str, parsed: Column | str | None = None) -> Column:
    """The items array of a JSON text; an empty array unless the text is a well-formed
    array of objects. Absent keys give null fields; other keys are ignored."""
    text = _c(col)
    parsed = items_json(text) if parsed is None else _c(parsed)
    empty = F.array().cast(ITEMS_TYPE)
    return F.when(items_status(text, parsed) == "ok", parsed).otherwise(empty)


ITEMS, ITEMS_STATUS = "_items", "_items_status"


def with_items(df: DataFrame, text: str = "items") -> DataFrame:
    """Add ``_items_status`` and ``_items`` from the JSON text, parsing it once.

    The parse is its own projection; Catalyst does not fold an expensive expression
    into the several expressions that read it, so each row is parsed a single time.
    """
    parsed = df.withColumn("_items_json", items_json(text))
    return (parsed.withColumn(ITEMS_STATUS, items_status(text, "_items_json"))
            .withColumn(ITEMS, parse_items(text, "_items_json"))
            .drop("_items_json"))


def digits_only(col: Column | str) -> Column:
    return F.regexp_replace(F.coalesce(_c(col), F.lit("")), r"[^0-9]", "")


def money(col: Column | str) -> Column:
    """A double amount as an exact decimal, so sums and rounding agree everywhere.

    It has six decimals. Amounts of 1e21 and more, which no price reaches, are null.
    """
    return _c(col).try_cast("decimal(27,6)")


def mean_price(col: str) -> Column:
    """The mean of a double column, from an exact sum, so partitioning never changes it."""
    return F.sum(money(col)).cast("double") / F.count(money(col))
