import datetime as dt

import pytest

from shopcast.functions.calendar import calendar_columns, utc_date, utc_iso_text, utc_minute_text
from shopcast.functions.text import lenient_timestamp


@pytest.fixture()
def far_zone(spark):
    """Run with a session time zone fourteen hours ahead of UTC."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_utc_fields_ignore_the_session_time_zone(far_zone):
    df = far_zone.createDataFrame([("2025-12-31T23:59:58.000123+00:00",)], "s string")
    row = df.select(utc_date(lenient_timestamp("s")).alias("d"),
                    utc_minute_text(lenient_timestamp("s")).alias("m"),
                    utc_iso_text(lenient_timestamp("s")).alias("iso")).first()
    assert row["d"] == dt.date(2025, 12, 31)
    assert row["m"] == "2025-12-31 23:59"
    assert row["iso"] == "2025-12-31T23:59:58.000123+00:00"


def test_calendar_columns_of_a_sunday_in_week_one(spark):
    day = spark.createDataFrame([(dt.date(2023, 1, 1),)], "day date")
    row = day.select(*[c.alias(n) for n, c in calendar_columns("day").items()]).first()
    # 1 January 2023 is a Sunday in ISO week 52 of 2022.
    assert (row["weekday"], row["is_weekend"], row["iso_week"], row["quarter"],
            row["month_name"]) == (6, 1, 52, 1, "Enero")


def test_negative_offsets_move_to_the_next_utc_day(spark):
    df = spark.createDataFrame([("2025-06-30 22:30:00-03:00",)], "s string")
    assert df.select(utc_date(lenient_timestamp("s"))).first()[0] == dt.date(2025, 7, 1)
