"""Decode, parse, time, validate and route messages: the ingestion core.

Input is any frame with a binary ``data`` column (other columns pass
through).  Output, from :func:`route_messages`, holds one row per input row:

``text``               payload decoded as UTF-8, NULL when the bytes are not UTF-8
``payload``            the JSON value as VARIANT, NULL when the text is not JSON
``event_time``         the event's time; NULL when the time step was not reached
``event_time_source``  ``timestamp``, ``order_date``, ``event_time`` or ``fallback``
``route``              ``order``, ``inventory``, ``user_activity`` or ``error``
``error_code``, ``error_type``, ``error_message``  NULL unless route is ``error``

Everything is a column expression, so Spark runs it in whole-stage code
generation and the JSON text is parsed once per row.  No shuffle happens here.
"""

from __future__ import annotations

from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake import schemas as S
from eventlake.functions.timeparse import parse_iso8601
from eventlake.operators import checks as C
from eventlake.operators.fields import FIELDS as f
from eventlake.operators.fields import drop_fields, stage_fields
from eventlake.operators.validate import VALIDATORS, stage_items
from eventlake.session import clock

# Fixed descriptions for failures that carry no message of their own.
BAD_ENCODING_MESSAGE = "Payload is not valid UTF-8"
BAD_JSON_MESSAGE = "Payload is not exactly one JSON value"
NOT_OBJECT_MESSAGE = "JSON payload is not an object"
BAD_TIME_TYPE_MESSAGE = "Event time field does not hold a string"

EARLY_CODES = ("bad_encoding", "bad_json", "not_object", "missing_event_type")


def fence(df: DataFrame) -> DataFrame:
    """Pass the rows through a one-element ``explode``.

    The optimizer pushes a filter on a computed column below the projection
    that computes it by copying the expression into the filter; for the
    routing expressions that would evaluate the whole classification twice.
    A generator is not crossed by such pushdown, so filters on the route stay
    above it and the classification runs once per row.
    """
    return df.select(F.explode(F.array(F.struct(*[F.col(c) for c in df.columns])))
                     .alias("_row")).select("_row.*")


def decode_payload(df: DataFrame) -> DataFrame:
    """Adds ``text``: strict UTF-8 decoding of ``data``, NULL on bad bytes.

    A byte-order mark is valid UTF-8 and stays in the text.
    """
    return df.withColumn("text", F.try_validate_utf8(F.col("data").cast("string")))


def parse_payload(df: DataFrame) -> DataFrame:
    """Adds ``payload`` (VARIANT) and ``_is_object`` from ``text``.

    The parser ignores text after the first value, so the text is parsed as
    the middle of ``[text, h]`` where ``h`` is its own 64-bit hash: the parse
    counts only when the array holds exactly those two elements.  Empty text,
    trailing text, NaN, single quotes and a leading byte-order mark all fail.
    """
    text = F.col("text")
    digest = F.xxhash64(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","),
                                        digest.cast("string"), F.lit("]")))
    staged = df.withColumn("_wrapped", wrapped)
    w = F.col("_wrapped")
    ok = (F.try_variant_get(w, "$[1]", "bigint") == digest) & \
        F.try_variant_get(w, "$[2]", "variant").isNull()
    return (staged
            .withColumn("payload", F.when(ok, F.try_variant_get(w, "$[0]", "variant")))
            .withColumn("_is_object", text.rlike(r"^[ \t\n\r]*\{"))
            .drop("_wrapped"))


def _stage_event_time(df: DataFrame, now: Column) -> DataFrame:
    """Adds ``_time``: ``(time, source, bad_type)`` from the first truthy of
    the time fields; NULL for rows that are not JSON objects."""
    names = S.EVENT_TIME_FIELDS

    def first(pick) -> Column:
        expr = F.when(f.t(names[0]), pick(names[0]))
        for n in names[1:]:
            expr = expr.when(f.t(n), pick(n))
        return expr

    staged = df.select("*", first(f.v).alias("_cand"), first(f.k).alias("_cand_kind"),
                       first(F.lit).alias("_cand_name"))
    cand, is_str = F.col("_cand"), F.col("_cand_kind") == "string"
    staged = staged.withColumn(
        "_parsed", F.when(is_str, parse_iso8601(F.try_variant_get(cand, "$", "string"))))
    parsed = F.col("_parsed")
    time = (F.when(cand.isNull(), now).when(~is_str, F.lit(None).cast("timestamp"))
            .otherwise(F.coalesce(parsed, now)))
    source = (F.when(cand.isNull(), F.lit("fallback")).when(~is_str, F.lit(None))
              .when(parsed.isNotNull(), F.col("_cand_name")).otherwise(F.lit("fallback")))
    is_obj = F.col("payload").isNotNull() & F.col("_is_object")
    return (staged
            .withColumn("_time", F.when(is_obj, F.struct(
                time.alias("time"), source.alias("source"),
                (cand.isNotNull() & ~is_str).alias("bad_type"))))
            .drop("_cand", "_cand_kind", "_cand_name", "_parsed"))


@cache
def _error_struct() -> Column:
    """The first failure of a message.  The expression is large and the same in every
    plan, so it is built once."""
    type_name = f.string("event_type")
    per_type = F.when(type_name == S.ROUTE_ORDER, VALIDATORS[S.ROUTE_ORDER]()) \
        .when(type_name == S.ROUTE_INVENTORY, VALIDATORS[S.ROUTE_INVENTORY]()) \
        .when(type_name == S.ROUTE_ACTIVITY, VALIDATORS[S.ROUTE_ACTIVITY]())
    return C.first_failure(
        F.when(F.col("text").isNull(),
               C.error("bad_encoding", "UnicodeDecodeError", BAD_ENCODING_MESSAGE)),
        F.when(F.col("payload").isNull(),
               C.error("bad_json", "JSONDecodeError", BAD_JSON_MESSAGE)),
        F.when(~F.col("_is_object"),
               C.error("not_object", "AttributeError", NOT_OBJECT_MESSAGE)),
        C.check_event_type(),
        F.when(F.col("_time.bad_type"),
               C.error("bad_time_type", "AttributeError", BAD_TIME_TYPE_MESSAGE)),
        C.fail_when(~F.coalesce(type_name.isin(*S.EVENT_ROUTES), F.lit(False)),
                    C.error("unknown_event_type", C.VALUE_ERROR,
                            F.concat(F.lit("Unknown event_type: "), f.display("event_type")))),
        per_type,
    )


def classify(df: DataFrame, now: datetime | str | None = None, own_fields: bool = False) -> DataFrame:
    """Decoded, parsed and field-staged rows with ``_time`` and ``_error``.

    The staged ``_v_``/``_k_``/``_t_`` columns stay, for reports that need
    single check results; :func:`route_messages` drops them, and so needs only the
    ``own_fields`` of each event's type.
    """
    now_col = clock(now)
    staged = stage_items(stage_fields(parse_payload(decode_payload(df)), own_fields=own_fields))
    timed = _stage_event_time(staged, now_col)
    return timed.withColumn("_error", _error_struct())


def finish_routing(df: DataFrame) -> DataFrame:
    """Turns the output of :func:`classify` into the routed columns."""
    code = F.col("_error.code")
    reached = ~F.coalesce(code.isin(*EARLY_CODES), F.lit(False))
    routed = (df
              .withColumn("route", F.when(F.col("_error").isNull(), f.string("event_type"))
                          .otherwise(F.lit(S.ROUTE_ERROR)))
              .withColumn("error_code", code)
              .withColumn("error_type", F.col("_error.type"))
              .withColumn("error_message", F.col("_error.message"))
              .withColumn("event_time", F.when(reached, F.col("_time.time")))
              .withColumn("event_time_source", F.when(reached, F.col("_time.source"))))
    return fence(drop_fields(routed).drop("_error", "_time", "_is_object", "_bad_item"))


def route_messages(df: DataFrame, now: datetime | str | None = None) -> DataFrame:
    """Classify every row of ``df`` (binary ``data``) into exactly one route."""
    return finish_routing(classify(df, now, own_fields=True))


def text_messages(df: DataFrame, column: str = "line") -> DataFrame:
    """Turns a text column (e.g. JSON Lines) into the binary ``data`` the
    router takes; text is already decoded, so it is valid UTF-8."""
    return df.withColumn("data", F.col(column).cast("binary"))
