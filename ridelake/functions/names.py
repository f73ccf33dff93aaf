"""String expressions over object keys, file names and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leftmost "YYYY-MM" in a file name: four ASCII digits, a hyphen, two ASCII
# digits.  Not anchored, so digits may adjoin other digits.
MONTH_IN_NAME = r"([0-9]{4})-([0-9]{2})"

# Scheme and authority of a URL: everything up to the first "://", then up to
# the first "/", "?" or "#".  Group 1 is the path, up to the first "?" or "#".
URL_PATH = r"(?s)^.*?://[^/?#]*([^?#]*)"


def blank_to_null(c: Column) -> Column:
    """NULL for NULL or empty text, else the text unchanged."""
    return F.when(c != F.lit(""), c)


def file_name_of(key: Column) -> Column:
    """The part of an object key after its last '/' (the whole key if none)."""
    return F.substring_index(key, "/", -1)


def split_key_prefix(key: Column) -> Column:
    """The part of an object key before its last '/' ('' if it has none)."""
    prefix_len = F.length(key) - F.length(file_name_of(key)) - F.lit(1)
    return F.when(F.instr(key, "/") > 0, key.substr(F.lit(1), prefix_len)).otherwise(F.lit(""))


def month_of_file_name(name: Column) -> Column:
    """Month partition YYYYMM from a file name, NULL when the name has none.

    Folders never count: pass the file name, not the whole key.  The month
    is not range-checked, so '2023-13' gives 202313.
    """
    year = F.regexp_extract(name, MONTH_IN_NAME, 1)
    month = F.regexp_extract(name, MONTH_IN_NAME, 2)
    return F.when(year != F.lit(""), F.concat(year, month).cast("int"))


def file_id_of(file_name: Column) -> Column:
    """Fixed-length digest of a file name, used as a partition directory.

    File names may hold characters that need escaping in paths and may be
    longer than a path component allows; the digest is always 64 hex
    characters.
    """
    return F.sha2(file_name, 256)


def url_base_name(url: Column, default_name: str = "download.bin") -> Column:
    """File name a download of ``url`` lands under.

    The text after the last '/' of the URL path, cut at its first ';'.  The
    query string, fragment, port and host never reach it, and nothing is
    decoded or case-folded.  An empty name becomes ``default_name``.
    """
    path = F.regexp_extract(url, URL_PATH, 1)
    base = F.substring_index(F.substring_index(path, "/", -1), ";", 1)
    return F.when(base != F.lit(""), base).otherwise(F.lit(default_name))


def parse_month(value: object) -> int:
    """A partition value as an int month; rejects missing and non-integer values."""
    if isinstance(value, bool):
        raise ValueError(f"partition value must be an integer month, got {value!r}")
    if isinstance(value, int):
        return value
    if isinstance(value, str) and value.strip().isdigit() and value.strip().isascii():
        return int(value.strip())
    raise ValueError(f"partition value must be an integer month, got {value!r}")
