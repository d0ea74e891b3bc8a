"""Cleaning and conversion rules on small hand-made rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from millwright.functions import cleaning as C
from millwright.functions.metrics import efficiency, r1, r2


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def column(spark, values, expr, type_="string"):
    rows = one_col(spark, values, type_).select("v", expr("v").alias("out")).collect()
    return {r["v"]: r["out"] for r in rows}


def test_truncated_number(spark):
    got = column(spark, ["12.7", "-12.7", "1e3", " ", "abc", "1d", "1_0", ".5", None], C.truncated_number)
    assert got == {"12.7": 12, "-12.7": -12, "1e3": 1000, " ": None, "abc": None, "1d": None,
                   "1_0": None, ".5": 0, None: None}


def test_text_flag(spark):
    got = column(spark, ["YES", "on", "y", " true", "", None, "TRUE", "1", "0"], C.text_flag)
    assert got == {"YES": True, "on": True, "y": False, " true": False, "": False, None: None,
                   "TRUE": True, "1": True, "0": False}


def test_parse_timestamp(spark):
    got = column(
        spark,
        ["2024-01-05", "2024-1-5 8:0:0", "2024-01-05T08:00:00", "2024-02-30", "2024-01-05 08:00:00.25", " 2024-01-05"],
        C.parse_timestamp,
    )
    assert got["2024-01-05"] == dt.datetime(2024, 1, 5)
    assert got["2024-1-5 8:0:0"] == dt.datetime(2024, 1, 5, 8)
    assert got["2024-01-05 08:00:00.25"] == dt.datetime(2024, 1, 5, 8, 0, 0, 250000)
    assert got["2024-01-05T08:00:00"] is None
    assert got["2024-02-30"] is None
    assert got[" 2024-01-05"] is None


def test_clean_machine_id(spark):
    got = column(spark, [" Machine 0007 ", "machine", "MACHINE7", "Machine-7", "000007\t", ""], C.clean_machine_id)
    assert got == {" Machine 0007 ": "0007", "machine": None, "MACHINE7": "MACHINE7", "Machine-7": "-7",
                   "000007\t": "000007", "": None}


def test_parse_duration(spark):
    got = column(
        spark,
        ["90", "01:02:03", "02:03", "1:99", "12.9", "1:2:3.5", "1:2:3:4", "", " 90 ", "n/a", None],
        C.parse_duration,
    )
    assert got == {"90": 90, "01:02:03": 3723, "02:03": 123, "1:99": 159, "12.9": 12, "1:2:3.5": None,
                   "1:2:3:4": None, "": None, " 90 ": 90, "n/a": None, None: None}


def test_normalize_state(spark):
    got = column(spark, [" running", "Finished", "paused", "", "open", "COMPLETED "], C.normalize_state)
    assert got == {" running": "OPENED", "Finished": "CLOSED", "paused": "PAUSED", "": "",
                   "open": "OPENED", "COMPLETED ": "CLOSED"}


def test_repair_end_time(spark):
    df = spark.createDataFrame(
        [(dt.datetime(1969, 12, 31, 23, 59, 59),), (dt.datetime(1970, 1, 1),), (None,)], "v timestamp_ntz"
    )
    got = [r[0] for r in df.select(C.repair_end_time("v")).collect()]
    assert got == [None, dt.datetime(1970, 1, 1), None]


def test_efficiency_and_rounding(spark):
    df = spark.createDataFrame([(50, 100), (900, 900), (10, 0), (None, 100), (5, None)], "r long, d long")
    effs = [r[0] for r in df.select(efficiency("r", "d")).collect()]
    assert effs == [0.5, 1.0, 0.0, None, 0.0]
    # mean of per-job ratios, zeros included: 50%
    assert df.limit(3).select(F.avg(efficiency("r", "d"))).collect()[0][0] == pytest.approx(0.5)
    vals = spark.createDataFrame([(1.005,), (2.675,), (60.25,)], "x double")
    # the rule works on the binary double: 1.005 is slightly below 1.005
    assert [r[0] for r in vals.select(r2("x")).collect()] == [1.0, 2.68, 60.25]
    assert [r[0] for r in vals.select(r1("x")).collect()] == [1.0, 2.7, 60.3]
