"""Column expressions on hand-made rows, including odd ones."""

import math

from pyspark.sql import functions as F

from ridelake.functions import (
    file_name_of,
    month_of_file_name,
    split_key_prefix,
    truncate_to_int,
    url_base_name,
)


def test_truncate_to_int_matches_non_ansi_cast(spark):
    values = [1.9, -1.9, 2.5, None, math.nan, math.inf, -math.inf, -1e10, 2147483647.0, 0.0, -0.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(truncate_to_int(F.col("x"))).collect()]
    assert got == [1, -1, 2, None, 0, 2147483647, -2147483648, -2147483648, 2147483647, 0, 0]


def test_month_of_file_name(spark):
    cases = {
        "yellow_tripdata_2023-01.parquet": 202301,
        "t_2023-01-15_2024-02.parquet": 202301,
        "t_12023-011.parquet": 202301,
        "t_2023-13.parquet": 202313,
        "t_202301.parquet": None,
        "t_2023-1.parquet": None,
        "trips.parquet": None,
        "": None,
        "ano_２０２３-01.parquet": None,  # full-width digits are not ASCII digits
    }
    df = spark.createDataFrame([(k,) for k in cases], "name string")
    got = {r[0]: r[1] for r in df.select("name", month_of_file_name(F.col("name"))).collect()}
    assert got == cases


def test_month_ignores_folders(spark):
    df = spark.createDataFrame([("yellow_tripdata/2023-08/trips_00.parquet",)], "key string")
    row = df.select(month_of_file_name(file_name_of(F.col("key")))).first()
    assert row[0] is None


def test_key_split(spark):
    keys = ["a/b/f.parquet", "f.parquet", "a/", "/f", ""]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = df.select(split_key_prefix(F.col("k")), file_name_of(F.col("k"))).collect()
    assert [tuple(r) for r in got] == [("a/b", "f.parquet"), ("", "f.parquet"), ("a", ""), ("", "f"), ("", "")]


def test_url_base_name(spark):
    cases = {
        "https://h.example/t_2023-01.parquet": "t_2023-01.parquet",
        "https://h.example/t_2023-01.parquet?x=1#f": "t_2023-01.parquet",
        "https://h.example/dir/": "download.bin",
        "https://h.example/a%20b.parquet": "a%20b.parquet",
        "https://h.example/a.parquet;v=1": "a.parquet",
        "https://h.example/a b.parquet": "a b.parquet",
        "HTTPS://H.Example:8080/x/Y.parquet": "Y.parquet",
        "https://h.example": "download.bin",
        "https://h.example?q=/a.parquet": "download.bin",
        "file:///tmp/x/a.parquet": "a.parquet",
    }
    df = spark.createDataFrame([(k,) for k in cases], "u string")
    got = {r[0]: r[1] for r in df.select("u", url_base_name(F.col("u"))).collect()}
    assert got == cases
