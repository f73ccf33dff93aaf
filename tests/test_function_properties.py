"""Column expressions agree with plain-Python statements of their rules on
generated strings, odd characters included."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridelake.functions import file_name_of, month_of_file_name, split_key_prefix, url_base_name

PIECES = st.sampled_from(
    ["2023", "-", "01", "13", "0", "1", "9", "/", "_", ".parquet", "a", " ", "ü", "２", "?", "#", ";", "://",
     "%20", "x=1", "h.example", ":8080", "trip", "\t", "\n"]
)
TEXT = st.lists(PIECES, max_size=12).map("".join)


def month_rule(name):
    m = re.search(r"([0-9]{4})-([0-9]{2})", name, flags=re.ASCII)
    return int(m.group(1) + m.group(2)) if m else None


def split_rule(key):
    if "/" not in key:
        return "", key
    prefix, _, name = key.rpartition("/")
    return prefix, name


def base_rule(url):
    at = url.find("://")
    if at < 0:
        return "download.bin"
    rest = url[at + 3 :]
    cut = min([i for i in (rest.find("/"), rest.find("?"), rest.find("#")) if i >= 0], default=len(rest))
    path = rest[cut:]
    end = min([i for i in (path.find("?"), path.find("#")) if i >= 0], default=len(path))
    base = path[:end].rsplit("/", 1)[-1].split(";", 1)[0]
    return base or "download.bin"


def _evaluate(spark, values, *exprs):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [tuple(r) for r in df.select("s", *[e(F.col("s")) for e in exprs]).collect()]


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=50, max_size=200))
def test_month_matches_rule(spark, names):
    for name, month in _evaluate(spark, names, month_of_file_name):
        assert month == month_rule(name), name


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=50, max_size=200))
def test_key_split_matches_rule(spark, keys):
    for key, prefix, name in _evaluate(spark, keys, split_key_prefix, file_name_of):
        assert (prefix, name) == split_rule(key), key


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT.map(lambda t: "https://" + t if t.startswith("h") else t), min_size=50, max_size=200))
def test_url_base_matches_rule(spark, urls):
    for url, base in _evaluate(spark, urls, url_base_name):
        assert base == base_rule(url), url
