"""Casting and text forms of values.

ANSI mode is on in Spark 4: a bad cast raises. Every cast here uses
``try_cast`` so junk becomes null (or a declared default) instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.codes import trim_ws

# Text read as boolean true by the defaulting cast.
TRUE_WORDS = ("1", "true", "yes", "on")


def nan_to_null(col: Column) -> Column:
    """NaN becomes null (NaN compares greater than every number in Spark)."""
    return F.when(~F.isnan(col), col)


def to_double(col: Column) -> Column:
    """Text or number to double: blank, junk and NaN become null."""
    return nan_to_null(trim_ws(col.cast("string")).try_cast("double"))


def to_long_truncating(col: Column) -> Column:
    """Text to bigint: exact for integers, decimals truncate, junk is null."""
    t = trim_ws(col.cast("string"))
    return F.coalesce(t.try_cast("bigint"), nan_to_null(t.try_cast("double")).try_cast("bigint"))


def named_values(names: Column, values: Column) -> Column:
    """Two lists as a map: values without a name are left out, of a repeated name the last counts."""
    pairs = F.filter(F.arrays_zip(names.alias("name"), values.alias("value")), lambda p: p["name"].isNotNull() & (p["name"] != ""))
    keys = F.array_distinct(F.transform(pairs, lambda p: p["name"]))
    return F.map_from_arrays(keys, F.transform(keys, lambda key: F.element_at(F.filter(pairs, lambda p: p["name"] == key), -1)["value"]))


def flag_to_bool(col: Column) -> Column:
    """'1' is true, '0' false; blank, null or other text is null."""
    t = trim_ws(col)
    return F.when(t == "1", F.lit(True)).when(t == "0", F.lit(False))


def truthy(col: Column) -> Column:
    """'1', 'true', 'yes' and 'on' (any case) are true; anything else false."""
    return F.lower(trim_ws(col.cast("string"))).isin(*TRUE_WORDS)


def double_text(col: Column) -> Column:
    """Plain decimal text of a double ('10.0', not '1.0E1'); NaN and null give ''.

    Spark prints magnitudes outside [1e-3, 1e7) in scientific notation; those
    digits are re-assembled as plain positional text.
    """
    s = col.cast("string")
    sign = F.regexp_extract(s, r"^(-?)", 1)
    lead = F.regexp_extract(s, r"^-?(\d)\.", 1)
    frac = F.regexp_extract(s, r"^-?\d\.(\d*)E", 1)
    frac = F.when(frac == "0", F.lit("")).otherwise(frac)
    exp = F.regexp_extract(s, r"E(-?\d+)$", 1).try_cast("int")
    digits = F.concat(lead, frac)
    n = F.length(digits)
    pos = F.when(exp + 1 >= n, F.concat(digits, F.repeat(F.lit("0"), exp + 1 - n), F.lit(".0"))).otherwise(
        F.concat(digits.substr(F.lit(1), exp + 1), F.lit("."), digits.substr(exp + 2, n)))
    neg = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    plain = F.concat(sign, F.when(exp >= 0, pos).otherwise(neg))
    out = F.when(F.isnan(col), F.lit("")).when(s.contains("E"), plain).otherwise(s)
    return F.coalesce(out, F.lit(""))


def value_text(col: Column, data_type: str) -> Column:
    """The all-text form of one column: null and NaN are '', dates ISO, containers JSON."""
    if data_type in ("double", "float"):
        return double_text(col)
    if data_type == "date":
        return F.coalesce(F.date_format(col, "yyyy-MM-dd"), F.lit(""))
    if data_type.startswith("map"):
        # key-sorted JSON object
        return F.coalesce(F.to_json(F.map_from_entries(F.array_sort(F.map_entries(col)))), F.lit(""))
    if data_type.startswith(("array", "struct")):
        return F.coalesce(F.to_json(col), F.lit(""))
    return F.coalesce(col.cast("string"), F.lit(""))
