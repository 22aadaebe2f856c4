"""Single validation checks over the staged payload fields.

Each check returns a nullable *error struct* ``(code, type, message)``: NULL
when the check passes.  A validator is the ``coalesce`` of its checks in
order, so the first failure wins.  The helpers beside each check give the
facts the check is built on, for reports that need them.  Checks read the
columns that :func:`eventlake.operators.fields.stage_fields` adds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlake import schemas as S
from eventlake.functions import json as J
from eventlake.operators.fields import FIELDS as f

VALUE_ERROR = "ValueError"
TYPE_ERROR = "TypeError"


def error(code: str, error_type: str | Column, message: Column | str) -> Column:
    """An error struct."""
    et = error_type if isinstance(error_type, Column) else F.lit(error_type)
    msg = message if isinstance(message, Column) else F.lit(message)
    return F.struct(F.lit(code).alias("code"), et.alias("type"), msg.alias("message"))


def fail_when(condition: Column, err: Column) -> Column:
    return F.when(F.coalesce(condition, F.lit(False)), err)


def first_failure(*checks: Column) -> Column:
    """The first non-null error struct, in order."""
    return F.coalesce(*checks)


def join_names(names: Sequence[tuple[Column, str]]) -> Column:
    """Names whose condition holds, joined by ', ' in the given order."""
    return F.concat_ws(", ", *[F.when(cond, F.lit(name)) for cond, name in names])


# --- event_type ------------------------------------------------------------

EVENT_TYPE_MESSAGE = "Missing required field: event_type"


def event_type_missing() -> Column:
    """True when ``event_type`` is absent or falsy."""
    return ~f.t("event_type")


def check_event_type() -> Column:
    return fail_when(event_type_missing(),
                     error("missing_event_type", VALUE_ERROR, EVENT_TYPE_MESSAGE))


# --- required fields -------------------------------------------------------

def missing_fields(fields: Sequence[str]) -> Column:
    """Required names whose key is absent or holds null, joined; NULL if none."""
    joined = join_names([(~f.present(name), name) for name in fields])
    return F.when(joined != "", joined)


def check_required_fields(fields: Sequence[str], event_name: str) -> Column:
    missing = missing_fields(fields)
    return F.when(missing.isNotNull(),
                  error("missing_fields", VALUE_ERROR,
                        F.concat(F.lit(f"{event_name} missing required fields: "), missing)))


# --- enums -----------------------------------------------------------------

def enum_valid(field: str, allowed: Sequence[str]) -> Column:
    """A string exactly equal to one of the allowed words."""
    return F.coalesce(f.string(field).isin(*allowed), F.lit(False))


def unhashable_type(field: str) -> Column:
    """A list or object in a set-membership test is a TypeError."""
    return F.when(f.k(field).isin("array", "object"), F.lit(TYPE_ERROR)).otherwise(
        F.lit(VALUE_ERROR))


def check_enum(field: str, allowed: Sequence[str], label: str) -> Column:
    """``label`` reads e.g. "order status"; allowed words print sorted."""
    message = F.concat(F.lit(f"Invalid {label} '"), f.display(field),
                       F.lit(f"'. Must be one of: {', '.join(sorted(allowed))}"))
    return fail_when(~enum_valid(field, allowed),
                     error("bad_enum", unhashable_type(field), message))


# --- order items and address ----------------------------------------------

ITEMS_MESSAGE = "Order must have at least one item"


def items_non_empty() -> Column:
    return (f.k("items") == "array") & (F.size(J.as_array(f.v("items"))) > 0)


def check_items_non_empty() -> Column:
    return fail_when(~items_non_empty(), error("no_items", VALUE_ERROR, ITEMS_MESSAGE))


def first_bad_item(items: Column) -> Column:
    """``(index, missing, non_object)`` of the first item lacking a key.

    A non-object item lacks all four keys.  A key that holds null is present.
    NULL when every item has all keys, or when ``items`` is not an array.
    """
    def per_item(item: Column, index: Column) -> Column:
        names = join_names([(~J.has_key(item, k), k) for k in S.ITEM_KEYS])
        obj = J.is_object(item)
        missing = F.when(obj, names).otherwise(F.lit(", ".join(S.ITEM_KEYS)))
        return F.when(missing != "", F.struct(index.alias("index"),
                                              missing.alias("missing"),
                                              (~obj).alias("non_object")))

    flagged = F.filter(F.transform(J.as_array(items), per_item), lambda s: s.isNotNull())
    return F.get(flagged, 0)


def item_message(bad: Column) -> Column:
    return F.concat(F.lit("Order item["), bad["index"].cast("string"),
                    F.lit("] missing required fields: "), bad["missing"])


def check_item_keys(bad: Column) -> Column:
    """``bad`` is :func:`first_bad_item` of the items, staged as a column."""
    err_type = F.when(bad["non_object"], F.lit(TYPE_ERROR)).otherwise(F.lit(VALUE_ERROR))
    return F.when(bad.isNotNull(), error("bad_item", err_type, item_message(bad)))


ADDRESS_NOT_OBJECT = "shipping_address must be an object"


def address_error_message(address: Column, address_kind: Column) -> Column:
    """Message of the address rule, NULL when the address is acceptable."""
    names = join_names([(~J.has_key(address, k), k) for k in S.ADDRESS_KEYS])
    return (F.when(address_kind != "object", F.lit(ADDRESS_NOT_OBJECT))
            .when(names != "", F.concat(F.lit("shipping_address missing required fields: "),
                                        names)))


def check_shipping_address() -> Column:
    message = address_error_message(f.v("shipping_address"), f.k("shipping_address"))
    return F.when(message.isNotNull(), error("bad_address", VALUE_ERROR, message))


# --- inventory quantity ----------------------------------------------------

def quantity_got() -> Column:
    """'str', 'list' or 'dict' for a non-numeric value; NULL for numbers and
    booleans."""
    k = f.k("quantity_change")
    return (F.when(k == "string", F.lit("str"))
            .when(k == "array", F.lit("list"))
            .when(k == "object", F.lit("dict")))


def check_numeric_quantity() -> Column:
    got = quantity_got()
    return F.when(got.isNotNull(),
                  error("not_numeric", VALUE_ERROR,
                        F.concat(F.lit("quantity_change must be numeric, got "), got)))


# --- activity platform -----------------------------------------------------

def platform_tested() -> Column:
    return (f.k("metadata") == "object") & F.coalesce(f.t("platform"), F.lit(False))


def platform_message() -> Column:
    return F.concat(F.lit("Invalid platform '"), f.display("platform"),
                    F.lit(f"' in metadata. Must be one of: {', '.join(S.PLATFORMS)}"))


def check_platform() -> Column:
    return fail_when(platform_tested() & ~enum_valid("platform", S.PLATFORMS),
                     error("bad_enum", unhashable_type("platform"), platform_message()))
