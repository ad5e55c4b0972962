from datetime import date

from dateutil.easter import easter

from shelfcast.functions.calendar import easter_sunday, holiday_count
from shelfcast.functions.dates import date_key, date_from_key
from shelfcast.sources.tables import create_small_dataframe


def test_easter_sunday_matches_dateutil(spark):
    easter_df = spark.range(1583, 4100).selectExpr("id", easter_sunday("int(id)"))
    assert dict(easter_df.collect()) == {
        year: easter(year) for year in range(1583, 4100)
    }


def test_holiday_count_handles_overlapping_and_suspended_holidays(spark):
    expected = {
        date(2038, 4, 25): 2,
        date(2004, 6, 10): 2,
        date(2024, 3, 29): 1,
        date(2012, 10, 5): 1,
        date(2013, 10, 5): 0,
        date(2015, 6, 4): 0,
        date(2015, 12, 8): 1,
        date(2016, 12, 1): 1,
        date(2024, 2, 13): 0,
        None: 0,
    }
    dates_df = create_small_dataframe(spark, [(day,) for day in expected], "d date")
    assert dict(dates_df.selectExpr("d", holiday_count("d")).collect()) == expected


def test_only_valid_eight_digit_keys_parse_as_dates(spark):
    valid = [20240229, 20000229, 10000101, 15821010, 99991231]
    invalid = [
        20230229,
        15000229,
        20241301,
        20240100,
        9990101,
        0,
        -20241105,
        2**31 - 1,
        None,
    ]
    keys_df = create_small_dataframe(
        spark, [(key,) for key in valid + invalid], "k int"
    )
    round_trip_df = keys_df.selectExpr("k", date_key(date_from_key("k")))
    assert dict(round_trip_df.collect()) == {key: key for key in valid} | dict.fromkeys(
        invalid
    )
