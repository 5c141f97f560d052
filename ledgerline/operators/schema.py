"""Column conforming and additive schema evolution."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ledgerline.functions.codes import trim_ws
from ledgerline.functions.text import snake_case


def conform_record(record: Column, aliases: Mapping[str, Sequence[str]], present: Column,
                   first_non_blank: bool = False) -> list[Column]:
    """Canonical columns from a ``map<string,string>`` record.

    ``aliases`` maps each canonical name to vendor names in preference
    order. Names are compared in snake case, so ``Symbol``, ``SYMBOL`` and
    ``symbol`` are one. By default the first alias **present** in the record's
    field list wins (even if blank); with ``first_non_blank`` the first
    non-blank value wins. Absent columns are null.
    """
    fields = F.transform(present, snake_case)

    def value(name: str) -> Column:
        same = F.filter(F.map_entries(record), lambda e: snake_case(e["key"]) == snake_case_name(name))
        return F.get(same, F.lit(0))["value"]

    out = []
    for canonical, names in aliases.items():
        if first_non_blank:
            vals = [F.when(trim_ws(value(n)) != "", value(n)) for n in names]
            out.append(F.coalesce(*vals).alias(canonical))
        else:
            expr = F.lit(None).cast("string")
            for n in reversed(names):
                expr = F.when(F.array_contains(fields, snake_case_name(n)), value(n)).otherwise(expr)
            out.append(expr.alias(canonical))
    return out


def check_case_collisions(names: Sequence[str]) -> None:
    seen: dict[str, str] = {}
    for n in names:
        k = n.lower()
        if k in seen and seen[k] != n:
            raise ValueError(f"column names differ only by case: {seen[k]!r} and {n!r}")
        seen[k] = n


def evolved_schema(stored: StructType, batch_columns: Sequence[str], declared: Mapping[str, str]) -> list[tuple[str, str]]:
    """(name, type) of the table after adding a batch: stored columns unchanged,
    new declared columns with their type, unseen columns as text."""
    have = {f.name: f.dataType.simpleString() for f in stored.fields}
    check_case_collisions([*have, *batch_columns])
    cols = list(have.items())
    for c in batch_columns:
        if c not in have:
            cols.append((c, declared.get(c, StringType().simpleString())))
            have[c] = cols[-1][1]
    return cols


def conform_batch(batch: DataFrame, schema: Sequence[tuple[str, str]]) -> DataFrame:
    """Cast a batch to the evolved schema; junk becomes null, missing columns are null."""
    present = set(batch.columns)
    return batch.select(*[
        (F.col(n).try_cast(t) if n in present else F.lit(None).cast(t)).alias(n) for n, t in schema])


def _is_text(dtype: str) -> bool:
    return dtype == "string"


def default_cast(col: Column, source_type: str, target_type: str, nullable: bool) -> Column:
    """One column cast with defaults instead of nulls.

    Numbers: junk becomes 0 even in a nullable column, where only a null
    input stays null; text with a fraction is junk for an integer column,
    while a fractional number truncates. Arrays keep only elements that cast
    and become empty when null. Maps become empty when null. Booleans are
    true for '1', 'true', 'yes', 'on' (any case) in text, else the value's
    truth. Text is '' for null, 'true'/'false' for booleans and JSON for
    containers.
    """
    from ledgerline.functions.casting import truthy

    src = source_type.lower()
    if target_type in ("double", "bigint", "int"):
        value = trim_ws(col).try_cast(target_type) if _is_text(src) else col.try_cast(target_type)
        out = F.coalesce(value, F.lit(0).cast(target_type))
        return F.when(col.isNull(), F.lit(None).cast(target_type)).otherwise(out) if nullable else out
    if target_type in ("array<double>", "array<bigint>"):
        element = target_type[6:-1]
        if not src.startswith("array"):
            return F.array().cast(target_type)

        def one(x):
            t = trim_ws(x.cast("string")).try_cast("double")
            return t if element == "double" else t.try_cast("bigint")
        return F.coalesce(F.array_compact(F.transform(col, one)), F.array().cast(target_type))
    if target_type == "map<string,string>":
        if not src.startswith("map"):
            return F.create_map().cast(target_type)
        return F.coalesce(F.transform_values(col, lambda _, v: F.coalesce(v.cast("string"), F.lit(""))),
                          F.create_map().cast(target_type))
    if target_type == "boolean":
        value = F.coalesce(truthy(col) if _is_text(src) else col.try_cast("boolean"), F.lit(False))
        return F.when(col.isNull(), F.lit(None).cast("boolean")).otherwise(value) if nullable else value
    if src.startswith(("array", "map", "struct")):
        return F.coalesce(F.to_json(col), F.lit(""))
    return F.coalesce(col.cast("string"), F.lit(""))


def cast_with_defaults(df: DataFrame, schema: Sequence[tuple[str, str, bool]]) -> DataFrame:
    """Cast ``df`` to ``schema`` — (name, type, nullable) — with defaults; absent columns get the default."""
    have = dict(df.dtypes)
    cols = []
    for name, dtype, nullable in schema:
        if name in have:
            cols.append(default_cast(F.col(name), have[name], dtype, nullable).alias(name))
        else:
            cols.append(default_cast(F.lit(None).cast("string"), "string", dtype, False).alias(name))
    return df.select(*cols)


def snake_case_name(name: str) -> str:
    """Python twin of ``snake_case`` for column names known on the driver."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name)
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", s).lower()
    s = re.sub(r"[^0-9a-z]+", "_", s).strip("_")
    return "f_" + s if s[:1].isdigit() else s
