"""Calendar column expressions, all evaluated in UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish month names, January to December, as the demand features label them.
SPANISH_MONTHS = ["Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio", "Julio", "Agosto",
                  "Septiembre", "Octubre", "Noviembre", "Diciembre"]

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def calendar_columns(day: Column | str) -> dict[str, Column]:
    """Calendar fields of a date: month, day of month, weekday (Monday 0), ISO week,
    quarter, weekend flag (Saturday and Sunday) and the Spanish month name."""
    d = F.col(day) if isinstance(day, str) else day
    weekday = F.weekday(d)
    return {
        "month": F.month(d),
        "day_of_month": F.dayofmonth(d),
        "weekday": weekday,
        "iso_week": F.weekofyear(d),
        "quarter": F.quarter(d),
        "is_weekend": F.when(weekday >= 5, F.lit(1)).otherwise(F.lit(0)),
        "month_name": F.element_at(F.array(*[F.lit(m) for m in SPANISH_MONTHS]), F.month(d)),
    }


CALENDAR_COLUMNS = ["month", "day_of_month", "weekday", "iso_week", "quarter", "is_weekend",
                    "month_name"]


def utc_minute_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm`` of a timestamp in UTC, seconds cut (not rounded)."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    of_day = F.pmod(micros, F.lit(_MICROS_PER_DAY))
    hour = F.floor(of_day / F.lit(3_600_000_000)).cast("int")
    minute = F.floor(F.pmod(of_day, F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("int")
    return F.concat(utc_date(ts).cast("string"), F.lit(" "), F.lpad(hour.cast("string"), 2, "0"),
                    F.lit(":"), F.lpad(minute.cast("string"), 2, "0"))


def utc_iso_text(ts: Column | str) -> Column:
    """ISO-8601 text of a timestamp in UTC with microseconds and a ``+00:00`` offset."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    of_day = F.pmod(micros, F.lit(_MICROS_PER_DAY))
    parts = [F.floor(of_day / F.lit(3_600_000_000)),
             F.floor(F.pmod(of_day, F.lit(3_600_000_000)) / F.lit(60_000_000)),
             F.floor(F.pmod(of_day, F.lit(60_000_000)) / F.lit(1_000_000))]
    hh, mi, ss = [F.lpad(p.cast("int").cast("string"), 2, "0") for p in parts]
    frac = F.lpad(F.pmod(of_day, F.lit(1_000_000)).cast("string"), 6, "0")
    return F.concat(utc_date(ts).cast("string"), F.lit("T"), hh, F.lit(":"), mi, F.lit(":"), ss,
                    F.lit("."), frac, F.lit("+00:00"))
