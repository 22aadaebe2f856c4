"""Top-level payload fields staged as plain columns before the checks run.

Each field the checks look at is read from the payload once (``_v_<name>``),
its JSON kind computed once (``_k_<name>``) and, for the fields tested for
truth, its truth value once (``_t_<name>``).  Later expressions refer to
these columns, so the plan stays small and every value is computed once.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake import schemas as S
from eventlake.functions import json as J

TOP_FIELDS = tuple(dict.fromkeys(
    ("event_type",) + S.EVENT_TIME_FIELDS + S.ORDER_REQUIRED + S.INVENTORY_REQUIRED
    + S.ACTIVITY_REQUIRED + ("metadata",)))
#: The event types whose checks read a field; the fields not named here concern every message.
FIELD_TYPES = {
    name: [route for route, names in (
        (S.ROUTE_ORDER, S.ORDER_REQUIRED), (S.ROUTE_INVENTORY, S.INVENTORY_REQUIRED),
        (S.ROUTE_ACTIVITY, (*S.ACTIVITY_REQUIRED, "metadata"))) if name in names]
    for name in TOP_FIELDS if name not in ("event_type", *S.EVENT_TIME_FIELDS)}
NESTED_FIELDS = ("platform",)
TRUTH_FIELDS = ("event_type",) + S.EVENT_TIME_FIELDS + ("metadata", "platform")
ALL_FIELDS = TOP_FIELDS + NESTED_FIELDS


class Fields:
    """Accessors for the staged field columns."""

    @staticmethod
    def v(name: str) -> Column:
        return F.col(f"_v_{name}")

    @staticmethod
    def k(name: str) -> Column:
        return F.col(f"_k_{name}")

    @staticmethod
    def t(name: str) -> Column:
        return F.col(f"_t_{name}")

    def string(self, name: str) -> Column:
        return J.string_of(self.v(name), self.k(name))

    def display(self, name: str) -> Column:
        return J.display_of(self.v(name), self.k(name))

    def present(self, name: str) -> Column:
        return self.v(name).isNotNull() & (self.k(name) != "null")


FIELDS = Fields()


@cache
def _kinds() -> list[Column]:
    return [J.kind_of_schema(F.col(f"_s_{n}")).alias(f"_k_{n}") for n in ALL_FIELDS]


@cache
def _truths() -> list[Column]:
    return [J.truthy_of(FIELDS.v(n), FIELDS.k(n)).alias(f"_t_{n}") for n in TRUTH_FIELDS]


def stage_fields(df: DataFrame, payload: str = "payload", own_fields: bool = False) -> DataFrame:
    """Adds the ``_v_``, ``_k_`` and ``_t_`` columns for every checked field.

    With ``own_fields``, fields that only checks of other event types read stay NULL:
    looking for a key costs as much as the object has keys.
    """
    p = F.col(payload)
    if own_fields:
        typed = df.withColumn("_type", F.try_variant_get(p, '$["event_type"]', "string"))
        values = typed.select("*", *[
            (F.when(F.col("_type").isin(FIELD_TYPES[n]), J.get(p, n)) if n in FIELD_TYPES else J.get(p, n))
            .alias(f"_v_{n}") for n in TOP_FIELDS]).drop("_type")
    else:
        values = df.select("*", *[J.get(p, n).alias(f"_v_{n}") for n in TOP_FIELDS])
    values = values.withColumn(
        "_v_platform", F.when(J.is_object(F.col("_v_metadata")),
                              J.get(F.col("_v_metadata"), "platform")))
    schemas = values.select("*", *[F.schema_of_variant(F.col(f"_v_{n}")).alias(f"_s_{n}")
                                   for n in ALL_FIELDS])
    kinds = schemas.select("*", *_kinds())
    kinds = kinds.drop(*[f"_s_{n}" for n in ALL_FIELDS])
    return kinds.select("*", *_truths())


def drop_fields(df: DataFrame) -> DataFrame:
    staged = [c for c in df.columns if c[:3] in ("_v_", "_k_", "_t_")]
    return df.drop(*staged)
