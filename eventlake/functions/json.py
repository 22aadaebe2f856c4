"""Column expressions over schemaless JSON held as Spark VARIANT values.

An absent key and a JSON ``null`` are different: ``get`` of an absent key is
SQL NULL, while a JSON null is a non-null variant for which
``is_variant_null`` holds.  ``kind`` names the JSON type of a value from
``schema_of_variant``; typed extraction coerces (``"5"`` becomes 5), so checks
test the kind first.

Expressions that look at one value several times (``truthy``, messages)
take the value's kind as a separate column, so that callers can compute the
kind once, in an earlier projection, and keep the plan small.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_KINDS = ("integer", "decimal", "double")


def get(value: Column, key: str) -> Column:
    """The variant under top-level ``key`` of an object; NULL when absent."""
    escaped = key.replace("\\", "\\\\").replace('"', '\\"')
    return F.try_variant_get(value, f'$["{escaped}"]', "variant")


def kind_of_schema(schema: Column) -> Column:
    """JSON kind from a ``schema_of_variant`` string: string, integer, decimal,
    double, boolean, null, array, object; NULL for an absent value."""
    return (F.when(schema.isNull(), F.lit(None).cast("string"))
            .when(schema == "STRING", "string")
            .when(schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "integer")
            .when(schema.startswith("DECIMAL"), "decimal")
            .when(schema.isin("DOUBLE", "FLOAT"), "double")
            .when(schema == "BOOLEAN", "boolean")
            .when(schema == "VOID", "null")
            .when(schema.startswith("ARRAY"), "array")
            .when(schema.startswith("OBJECT"), "object")
            .otherwise("other"))


def kind(value: Column) -> Column:
    """JSON kind of a variant (see :func:`kind_of_schema`)."""
    return kind_of_schema(F.schema_of_variant(value))


def is_object(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


def is_array(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value).startswith("ARRAY"), F.lit(False))


def is_present(value: Column) -> Column:
    """The key exists and does not hold JSON null."""
    return value.isNotNull() & ~F.coalesce(F.is_variant_null(value), F.lit(False))


def as_array(value: Column) -> Column:
    """Elements of a JSON array as ``array<variant>``, NULL otherwise."""
    return F.try_variant_get(value, "$", "array<variant>")


def as_map(value: Column) -> Column:
    """A JSON object as ``map<string, variant>``, NULL otherwise."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def has_key(value: Column, key: str) -> Column:
    """The object holds ``key``; a key holding null counts as present."""
    return get(value, key).isNotNull()


def string_of(value: Column, kind_col: Column) -> Column:
    """The text of a JSON string value, NULL for any other kind."""
    return F.when(kind_col == "string", F.try_variant_get(value, "$", "string"))


def truthy_of(value: Column, kind_col: Column) -> Column:
    """Truth value as a dynamic language sees it, given the value's kind.

    Falsy are: absent, null, ``""``, zero, ``false``, ``[]`` and ``{}``.
    """
    return (F.when(value.isNull(), False)
            .when(kind_col == "null", False)
            .when(kind_col == "string", F.try_variant_get(value, "$", "string") != "")
            .when(kind_col.isin(*NUMBER_KINDS), F.try_variant_get(value, "$", "double") != 0)
            .when(kind_col == "boolean", F.try_variant_get(value, "$", "boolean"))
            .when(kind_col == "array", F.size(as_array(value)) > 0)
            .when(kind_col == "object", F.size(as_map(value)) > 0)
            .otherwise(True))


def truthy(value: Column) -> Column:
    return truthy_of(value, kind(value))


def display_of(value: Column, kind_col: Column) -> Column:
    """A value as error messages print it: strings bare, others as JSON."""
    return F.when(kind_col == "string", F.try_variant_get(value, "$", "string")) \
        .otherwise(F.to_json(value))


def top_level_keys(value: Column) -> Column:
    """Distinct top-level keys of an object, sorted by code point."""
    return F.array_sort(F.map_keys(as_map(value)))
