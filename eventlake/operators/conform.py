"""Conform valid events to their table schema: typed rows or schema rejects.

A JSON value fits a column type when:

* STRING: a string or a number (the number's text is stored);
* BIGINT: a whole number within 64 bits (not a boolean, no fractional part);
* DOUBLE: a number (not a boolean);
* TIMESTAMP: ISO-8601 text in the grammar of the event-time parser;
* struct: an object whose declared fields fit; array: an array of fitting
  elements.

Every field is required (absent or null fails), nested item and address
fields included; only ``ip_address``, ``user_agent``, ``metadata`` and the
fields of ``metadata`` may be null or absent.  Undeclared keys are ignored.
Rows that do not fit become ``SchemaError`` dead letters.

As in routing, every value is read once into a staged column (``_cv_``), its
JSON kind computed once (``_ck_``), and item arrays are staged element-wise,
so the typing expressions refer to plain columns.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake import schemas as S
from eventlake.functions import json as J
from eventlake.functions.timeparse import parse_iso8601
from eventlake.operators.route import fence

SCHEMA_ERROR = "SchemaError"
_NUMBER = ("integer", "decimal", "double")
_NESTED = {"shipping_address": S.ADDRESS_TYPE, "metadata": S.METADATA_TYPE}


def _fields(route: str) -> list[T.StructField]:
    return [f for f in S.TABLES[route][1].fields if f.name != "ingestion_timestamp"]


def _leaf(value: Column, kind: Column, dtype: T.DataType,
          parsed_ts: Column | None = None) -> tuple[Column, Column]:
    """``(fits, typed)`` of a scalar value with a known kind."""
    if isinstance(dtype, T.StringType):
        return kind.isin("string", *_NUMBER), F.try_variant_get(value, "$", "string")
    if isinstance(dtype, T.LongType):
        typed = F.try_variant_get(value, "$", "bigint")
        # A decimal's text shows every digit; a double is whole if it equals its floor.
        text, real = F.try_variant_get(value, "$", "string"), F.try_variant_get(value, "$", "double")
        whole = F.when(kind == "decimal", text.rlike(r"^-?[0-9]+([.]0*)?$")).otherwise(real == F.floor(real))
        fits = (kind == "integer") | (kind.isin("decimal", "double") & typed.isNotNull() & whole)
        return fits, typed
    if isinstance(dtype, T.DoubleType):
        return kind.isin(*_NUMBER), F.try_variant_get(value, "$", "double")
    if isinstance(dtype, T.TimestampType):
        return parsed_ts.isNotNull(), parsed_ts
    raise TypeError(f"unsupported column type {dtype}")


def _required(fits: Column, kind: Column) -> Column:
    return kind.isNotNull() & (kind != "null") & F.coalesce(fits, F.lit(False))


def _optional(fits: Column, kind: Column) -> Column:
    return kind.isNull() | (kind == "null") | F.coalesce(fits, F.lit(False))


@cache
def _kind(name: str) -> Column:
    return J.kind_of_schema(F.col(f"_cs_{name}")).alias(f"_ck_{name}")


@cache
def _item_kinds() -> Column:
    keys = [fld.name for fld in S.ITEM_TYPE.fields]
    return F.transform("_ci2", lambda y: F.struct(
        y["obj"].alias("obj"), *[y[k].alias(k) for k in keys],
        *[J.kind_of_schema(y[f"{k}_s"]).alias(f"{k}_k") for k in keys]))


@cache
def _route_check(route: str) -> Column:
    """Whether a route's staged fields fit, which do not, and the typed row."""
    fields = _fields(route)
    parts = [_field_parts(fld) for fld in fields]
    ok = F.lit(True)
    for fits, _ in parts:
        ok = ok & fits
    failing = F.concat_ws(", ", *[F.when(~fits, F.lit(fld.name)) for (fits, _), fld in zip(parts, fields)])
    row = F.struct(*[typed.alias(fld.name) for (_, typed), fld in zip(parts, fields)])
    return F.when(F.col("route") == route, F.struct(
        ok.alias("ok"), failing.alias("failing"), row.alias("row")))


def _stage(df: DataFrame) -> DataFrame:
    """Adds the staged value, kind and parsed-time columns conform needs."""
    p = F.col("payload")
    routes = {}
    for r in S.EVENT_ROUTES:
        for f in _fields(r):
            routes.setdefault(f.name, []).append(r)
    names = sorted(routes)
    # Only the columns of the row's own table are looked up.
    out = df.select("*", *[F.when(F.col("route").isin(routes[n]), J.get(p, n)).alias(f"_cv_{n}") for n in names])
    nested = [(parent, fld.name) for parent, st in _NESTED.items() for fld in st.fields]
    out = out.select("*", *[J.get(F.col(f"_cv_{parent}"), k).alias(f"_cv_{parent}__{k}")
                            for parent, k in nested])
    staged = names + [f"{parent}__{k}" for parent, k in nested]
    out = out.select("*", *[F.schema_of_variant(F.col(f"_cv_{n}")).alias(f"_cs_{n}")
                            for n in staged])
    out = out.select("*", *[_kind(n) for n in staged]).drop(*[f"_cs_{n}" for n in staged])
    ts_names = ("order_date", "timestamp")
    out = out.select("*", *[parse_iso8601(J.string_of(F.col(f"_cv_{n}"), F.col(f"_ck_{n}")))
                            .alias(f"_ct_{n}") for n in ts_names])
    # Items, element by element: values, then their schemas, then kinds.
    keys = [fld.name for fld in S.ITEM_TYPE.fields]
    items = J.as_array(F.col("_cv_items"))
    out = out.withColumn("_ci1", F.transform(items, lambda x: F.struct(
        J.is_object(x).alias("obj"), *[J.get(x, k).alias(k) for k in keys])))
    out = out.withColumn("_ci2", F.transform("_ci1", lambda y: F.struct(
        y["obj"].alias("obj"), *[y[k].alias(k) for k in keys],
        *[F.schema_of_variant(y[k]).alias(f"{k}_s") for k in keys])))
    out = out.withColumn("_ci3", _item_kinds())
    return out.drop("_ci1", "_ci2")


def _item_parts(y: Column) -> tuple[Column, Column]:
    parts = [_leaf(y[f.name], y[f"{f.name}_k"], f.dataType) for f in S.ITEM_TYPE.fields]
    fits = y["obj"]
    for (ok, _), f in zip(parts, S.ITEM_TYPE.fields):
        fits = fits & _required(ok, y[f"{f.name}_k"])
    typed = F.struct(*[t.alias(f.name) for (_, t), f in zip(parts, S.ITEM_TYPE.fields)])
    return fits, typed


def _field_parts(fld: T.StructField) -> tuple[Column, Column]:
    """``(fits, typed)`` of one top-level field from the staged columns."""
    name = fld.name
    value, kind = F.col(f"_cv_{name}"), F.col(f"_ck_{name}")
    if isinstance(fld.dataType, T.StructType):
        parts = []
        for sub in fld.dataType.fields:
            sv, sk = F.col(f"_cv_{name}__{sub.name}"), F.col(f"_ck_{name}__{sub.name}")
            ok, typed = _leaf(sv, sk, sub.dataType)
            ok = _optional(ok, sk) if sub.nullable else _required(ok, sk)
            parts.append((ok, F.when(sk.isNotNull() & (sk != "null"), typed)))
        fits = kind == "object"
        for ok, _ in parts:
            fits = fits & ok
        typed = F.when(kind == "object", F.struct(
            *[t.alias(sub.name) for (_, t), sub in zip(parts, fld.dataType.fields)]))
    elif isinstance(fld.dataType, T.ArrayType):
        fits = (kind == "array") & F.forall("_ci3", lambda y: F.coalesce(_item_parts(y)[0],
                                                                        F.lit(False)))
        typed = F.transform("_ci3", lambda y: _item_parts(y)[1])
    else:
        ts = F.col(f"_ct_{name}") if isinstance(fld.dataType, T.TimestampType) else None
        fits, typed = _leaf(value, kind, fld.dataType, ts)
    if fld.nullable:
        return _optional(fits, kind), F.when(kind.isNotNull() & (kind != "null"), typed)
    return _required(fits, kind), typed


def conform(routed: DataFrame) -> DataFrame:
    """Adds ``conforms``, ``schema_error`` and one typed struct per route
    (``order_row``, ``inventory_row``, ``user_activity_row``).

    Error rows get NULL in all of them.  A typed struct is NULL unless the
    row conforms to that route's table.
    """
    route = F.col("route")
    out = _stage(routed)
    for r in S.EVENT_ROUTES:
        out = out.withColumn(f"_c_{r}", _route_check(r))
    conforms = F.lit(None).cast("boolean")
    failing = F.lit(None).cast("string")
    for r in S.EVENT_ROUTES:
        cur = F.col(f"_c_{r}")
        conforms = F.when(route == r, cur["ok"]).otherwise(conforms)
        failing = F.when(route == r, cur["failing"]).otherwise(failing)
    out = out.withColumn("conforms", conforms).withColumn(
        "schema_error", F.when(~F.col("conforms"),
                               F.concat(F.lit("Values do not fit the table schema: "), failing)))
    for r in S.EVENT_ROUTES:
        out = out.withColumn(f"{r}_row", F.when(F.col("conforms") & (route == r),
                                                F.col(f"_c_{r}")["row"]))
    staged = [c for c in out.columns if c.startswith(("_cv_", "_ck_", "_ct_", "_c_"))]
    return fence(out.drop(*staged, "_ci3"))
