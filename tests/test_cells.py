import datetime as dt

from pyspark.sql import functions as F

from gaugeworks.functions.cells import clean_text, clean_value, is_number, parse_day_first, to_float32, to_number


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x STRING")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_clean_text_trims_collapses_and_nulls_tokens(spark):
    values = ["  12.5 ", "a \t\n b", " x ", "", "NaN", "nan", "N/A", "null", "NA", "None", "Nan", "n/a "]
    assert one_column(spark, values, clean_text) == ["12.5", "a b", "x", None, None, None, None, None, None, None, "Nan", None]


def test_clean_value_number_marks(spark):
    values = ["1,352.89", "12,34", "-", "erro", "1d", "12.3.4", " 0,0 "]
    assert one_column(spark, values, clean_value) == ["1352.89", "1234", "-", "erro", "1d", "12.3.4", "00"]

    def comma(c):
        return clean_value(c, thousands=".", decimal=",")

    assert one_column(spark, ["1.352,89", "19,73", "34.09", "-"], comma) == ["1352.89", "19.73", "3409", "-"]


def test_number_pattern(spark):
    values = ["12", "-1.5", "+.5", "1e5", "1.2E-3", "1d", "1f", "12.", "abc", "-", "12.3.4", "Infinity"]
    assert one_column(spark, values, is_number) == [True, True, True, True, True] + [False] * 7
    assert one_column(spark, ["1e5", "x"], to_number) == [100000.0, None]


def test_day_first_times(spark):
    values = [
        "1/5/2024 6:00:00",
        "01/05/2024 06:00:00",
        "29/02/2024 1:2:3",
        "31/04/2024 00:00:00",
        "01/05/2024 24:00:00",
        "01/05/2024 23:59:60",
        "01/05/24 07:00:00",
        "03/05/2024 08:00",
        "2024-05-04 09:00:00",
        "Momento",
    ]
    expected = [dt.datetime(2024, 5, 1, 6), dt.datetime(2024, 5, 1, 6), dt.datetime(2024, 2, 29, 1, 2, 3)] + [None] * 7
    assert one_column(spark, values, parse_day_first) == expected


def test_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = one_column(spark, ["04/11/2018 00:30:00"], parse_day_first)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2018, 11, 4, 0, 30)]


def test_float32_rounding(spark):
    df = spark.createDataFrame([(12.34,)], "v DOUBLE")
    assert df.select(to_float32(F.col("v"))).first()[0] == 12.34000015258789
