"""Per-type validators: the first failing check of an event decides its error.

Validators read the staged field columns (see ``operators.fields``) and the
``_bad_item`` column that :func:`stage_items` adds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake import schemas as S
from eventlake.operators import checks as C
from eventlake.operators.fields import FIELDS as f


def stage_items(df: DataFrame) -> DataFrame:
    """Adds ``_bad_item``: the first order item lacking a required key."""
    is_order = f.string("event_type") == S.ROUTE_ORDER
    return df.withColumn("_bad_item", F.when(is_order & (f.k("items") == "array"),
                                             C.first_bad_item(f.v("items"))))


def validate_order() -> Column:
    """Required fields, status, items, item keys, shipping address."""
    return C.first_failure(
        C.check_required_fields(S.ORDER_REQUIRED, "Order"),
        C.check_enum("status", S.ORDER_STATUSES, "order status"),
        C.check_items_non_empty(),
        C.check_item_keys(F.col("_bad_item")),
        C.check_shipping_address(),
    )


def validate_inventory() -> Column:
    """Required fields, reason, numeric quantity_change."""
    return C.first_failure(
        C.check_required_fields(S.INVENTORY_REQUIRED, "Inventory"),
        C.check_enum("reason", S.INVENTORY_REASONS, "inventory reason"),
        C.check_numeric_quantity(),
    )


def validate_activity() -> Column:
    """Required fields, activity type, platform."""
    return C.first_failure(
        C.check_required_fields(S.ACTIVITY_REQUIRED, "Activity"),
        C.check_enum("activity_type", S.ACTIVITY_TYPES, "activity_type"),
        C.check_platform(),
    )


VALIDATORS = {
    S.ROUTE_ORDER: validate_order,
    S.ROUTE_INVENTORY: validate_inventory,
    S.ROUTE_ACTIVITY: validate_activity,
}
