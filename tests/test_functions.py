"""Column functions on small hand-made inputs with hand-derived answers."""

from decimal import Decimal
import datetime as dt

import pytest
from pyspark.sql import functions as F

from pregao.functions import (decision_label, format_share, parse_period,
                              signed_growth, ticker_from_file_name)


def test_ticker_from_file_name(spark):
    names = ["b_ABCD3.xls", "dfp_WXYZ11.xlsx", "b_B3SA3.xlsx", "b_ABCD3 (1).xls", "desktop.ini", "abc", "x.y.z"]
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    got = [r.t for r in df.select(ticker_from_file_name("file_name").alias("t")).collect()]
    assert got == ["ABCD3", "WXYZ11", "B3SA3", "3 (1)", "sktop", "abc", "x.y"]


def test_parse_period(spark):
    texts = ["31/03/2020", "31/3/2020", "1/3/2020", "31/02/2020", " 1/3/2020", "01/03/20", "x", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_period("t").alias("d")).collect()]
    assert got == [dt.date(2020, 3, 31), dt.date(2020, 3, 31), dt.date(2020, 3, 1), None, None, None, None, None]


def test_signed_growth_covers_every_sign_pair(spark):
    values = [100, 150, -50, -25, -75, 0, 0, 10, 0, -5, 20, None]
    rows = [(i, float(v) if v is not None else None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "i int, v double")
    from pyspark.sql import Window
    w = Window.orderBy("i")
    got = [r.g for r in df.select(signed_growth(F.lag("v").over(w), F.col("v")).alias("g")).orderBy("i").collect()]
    assert got == [None, 0.5, -1.0, 0.5, -2.0, 1.0, None, 1.0, -1.0, -1.0, 1.0, None]


def test_decision_label(spark):
    xs = [0.01, 0.0, -0.01, -0.02, -0.03, None]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r.d for r in df.select(decision_label(F.col("x")).alias("d")).collect()]
    assert got == [2, 0, 1, 1, 0, 0]


def test_format_share_rounds_half_to_even(spark):
    df = spark.createDataFrame([(5 / 11,), (0.125,), (1.0,), (0.0,), (0.4545,), (0.0625,), (0.0635,)], "s double")
    got = [r.t for r in df.select(format_share(F.col("s")).alias("t")).collect()]
    assert got == ["45.5%", "12.5%", "100.0%", "0.0%", "45.5%", "6.2%", f"{Decimal(0.0635) * 100:.1f}%"]
