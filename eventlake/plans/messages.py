"""Jobs over the message log: each classifies messages and reports one facet.

All of them share one plan shape: scan the log, run the column-only
classification (no shuffle), project the few columns the report needs and
only then remove redelivered copies by ``message_id``, so the shuffle carries
small rows rather than payloads.  Copies of a message are identical, so the
copy kept does not matter.

Every job takes ``(spark, tables_dir)`` plus its parameters; ``now`` is the
batch clock and defaults to the current time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake import schemas as S
from eventlake.functions import json as J
from eventlake.functions.timeparse import iso_text
from eventlake.operators import checks as C
from eventlake.operators.conform import SCHEMA_ERROR, conform
from eventlake.operators.envelope import (dead_letter_envelope, encode_envelope, lake_line,
                                          tumbling_window)
from eventlake.operators.fields import FIELDS as f
from eventlake.operators.route import classify, decode_payload, finish_routing
from eventlake.session import clock, new_workspace
from eventlake.sources.tables import read_messages

Now = datetime | str | None


def _once(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(["message_id"])


def classified(spark: SparkSession, tables_dir: str, now: Now = None) -> DataFrame:
    """Every log row with the staged checks (``_v_``/``_k_``/``_t_``,
    ``_time``, ``_error``) still attached."""
    return classify(read_messages(spark, tables_dir), now)


def routed(spark: SparkSession, tables_dir: str, now: Now = None) -> DataFrame:
    """Every log row with its route, error and event time."""
    return finish_routing(classified(spark, tables_dir, now))


def _objects(df: DataFrame) -> DataFrame:
    return df.where(F.col("payload").isNotNull() & F.col("_is_object"))


def typed_objects(df: DataFrame, types: tuple[str, ...] = S.EVENT_ROUTES) -> DataFrame:
    return _objects(df).where(f.string("event_type").isin(*types))


# --- decoding, parsing, timing, routing -------------------------------------

def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict UTF-8 decoding of every row, redeliveries included."""
    decoded = decode_payload(read_messages(spark, tables_dir))
    return decoded.select(
        "message_id", "text",
        F.when(F.col("text").isNull(), F.lit("bad_encoding")).alias("error_code"))


def parse_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schemaless JSON parse of each distinct message."""
    df = classified(spark, tables_dir)
    code = F.col("_error.code")
    parse_code = F.when(code.isin("bad_encoding", "bad_json", "not_object"), code)
    is_obj = parse_code.isNull()
    return _once(df.select(
        "message_id", parse_code.alias("error_code"),
        F.when(is_obj, J.top_level_keys(F.col("payload"))).alias("top_keys"),
        F.when(is_obj, F.to_json(f.v("event_type"))).alias("event_type")))


def extract_event_time(spark: SparkSession, tables_dir: str, now: Now = None) -> DataFrame:
    """Event time of each distinct object message with a truthy event_type."""
    df = _objects(classified(spark, tables_dir, now)).where(f.t("event_type"))
    bad = F.col("_time.bad_type")
    return _once(df.select(
        "message_id", F.col("_time.time").alias("event_time"),
        F.col("_time.source").alias("event_time_source"),
        F.when(bad, F.lit("bad_time_type")).alias("error_code")))


def split_routes(messages: DataFrame, path: str) -> None:
    """Write routed messages to one output per route, ``<path>/route=<route>``, in one
    pass over the input."""
    (messages.select("message_id", "publish_time", "data", "event_time", "error_code", "route")
     .write.partitionBy("route").parquet(path))


def route_events(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Deliver the four routes as separate outputs, and return the route of every log
    row as delivered; copies share their original's route."""
    path = output_path or new_workspace(spark, "routes")
    split_routes(routed(spark, tables_dir), path)
    return spark.read.parquet(path).select("message_id", F.col("route").cast("string").alias("route"))


def route_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per route, each distinct message once (a single row)."""
    per_message = _once(routed(spark, tables_dir).select("message_id", "route"))
    return per_message.agg(*[
        F.count_if(F.col("route") == r).alias(name) for r, name in (
            (S.ROUTE_ORDER, "num_orders"), (S.ROUTE_INVENTORY, "num_inventory"),
            (S.ROUTE_ACTIVITY, "num_activity"), (S.ROUTE_ERROR, "num_errors"))])


# --- single checks ----------------------------------------------------------

def check_event_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _objects(classified(spark, tables_dir))
    failed = C.event_type_missing()
    return _once(df.select("message_id", failed.alias("failed"),
                           F.when(failed, F.lit(C.EVENT_TYPE_MESSAGE)).alias("error_message")))


_REQUIRED = {S.ROUTE_ORDER: S.ORDER_REQUIRED, S.ROUTE_INVENTORY: S.INVENTORY_REQUIRED,
             S.ROUTE_ACTIVITY: S.ACTIVITY_REQUIRED}


def check_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = typed_objects(classified(spark, tables_dir))
    et = f.string("event_type")
    missing = F.when(et == S.ROUTE_ORDER, C.missing_fields(S.ORDER_REQUIRED)) \
        .when(et == S.ROUTE_INVENTORY, C.missing_fields(S.INVENTORY_REQUIRED)) \
        .otherwise(C.missing_fields(S.ACTIVITY_REQUIRED))
    return _once(df.select("message_id", et.alias("event_type"), missing.alias("missing")))


_ENUMS = ((S.ROUTE_ORDER, "status", S.ORDER_STATUSES),
          (S.ROUTE_INVENTORY, "reason", S.INVENTORY_REASONS),
          (S.ROUTE_ACTIVITY, "activity_type", S.ACTIVITY_TYPES))


def check_enums(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = typed_objects(classified(spark, tables_dir))
    et = f.string("event_type")
    field = value = valid = None
    for route, name, allowed in _ENUMS:
        is_r = et == route
        field = F.when(is_r, F.lit(name)) if field is None else field.when(is_r, F.lit(name))
        v = F.to_json(f.v(name))
        value = F.when(is_r, v) if value is None else value.when(is_r, v)
        ok = C.enum_valid(name, allowed)
        valid = F.when(is_r, ok) if valid is None else valid.when(is_r, ok)
    present = F.when(et == S.ROUTE_ORDER, f.present("status")) \
        .when(et == S.ROUTE_INVENTORY, f.present("reason")) \
        .otherwise(f.present("activity_type"))
    return _once(df.where(present).select("message_id", field.alias("field"),
                                          value.alias("value"), valid.alias("valid")))


def _orders(df: DataFrame) -> DataFrame:
    return typed_objects(df, (S.ROUTE_ORDER,))


def check_items_non_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _orders(classified(spark, tables_dir)).where(f.present("items"))
    ok = C.items_non_empty()
    return _once(df.select("message_id", ok.alias("ok"),
                           F.when(~ok, F.lit(C.ITEMS_MESSAGE)).alias("error_message")))


def check_item_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _orders(classified(spark, tables_dir)).where(C.items_non_empty())
    bad = F.col("_bad_item")
    return _once(df.select("message_id", bad["index"].alias("item_index"),
                           bad["missing"].alias("missing"),
                           F.when(bad.isNotNull(), C.item_message(bad)).alias("error_message")))


def check_shipping_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _orders(classified(spark, tables_dir)).where(f.present("shipping_address"))
    message = C.address_error_message(f.v("shipping_address"), f.k("shipping_address"))
    return _once(df.select("message_id", message.alias("error_message")))


def check_numeric_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = typed_objects(classified(spark, tables_dir), (S.ROUTE_INVENTORY,)) \
        .where(f.present("quantity_change"))
    got = C.quantity_got()
    return _once(df.select(
        "message_id", got.isNull().alias("numeric"), got.alias("got"),
        F.when(got.isNotNull(), F.concat(F.lit("quantity_change must be numeric, got "), got))
        .alias("error_message")))


def check_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = typed_objects(classified(spark, tables_dir), (S.ROUTE_ACTIVITY,))
    tested = C.platform_tested()
    valid = F.when(tested, C.enum_valid("platform", S.PLATFORMS))
    return _once(df.select("message_id", tested.alias("tested"), valid.alias("valid"),
                           F.when(~valid, C.platform_message()).alias("error_message")))


def _validator_report(spark: SparkSession, tables_dir: str, route: str) -> DataFrame:
    from eventlake.operators.validate import VALIDATORS
    df = typed_objects(classified(spark, tables_dir), (route,)).where(
        ~F.coalesce(F.col("_time.bad_type"), F.lit(False)))
    err = VALIDATORS[route]()
    return _once(df.select("message_id", err["code"].alias("error_code"),
                           err["message"].alias("error_message")))


def validate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order validation alone (required fields, status, items, item keys,
    address) for each distinct object message whose event_type is 'order'."""
    return _validator_report(spark, tables_dir, S.ROUTE_ORDER)


def validate_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory validation alone (required fields, reason, numeric quantity)."""
    return _validator_report(spark, tables_dir, S.ROUTE_INVENTORY)


def validate_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity validation alone (required fields, activity type, platform)."""
    return _validator_report(spark, tables_dir, S.ROUTE_ACTIVITY)


# --- conformance, envelopes and lake records ---------------------------------

def _valid(spark: SparkSession, tables_dir: str, now: Now = None) -> DataFrame:
    return routed(spark, tables_dir, now).where(F.col("route") != S.ROUTE_ERROR)


def conform_to_schema(spark: SparkSession, tables_dir: str, now: Now = None,
                      output_path: str | None = None) -> DataFrame:
    """Whether each valid event fits its table.

    Events that do not fit are written as SchemaError dead letters to
    ``<output_path>/dead_letters``; both come from one typed pass, which is stored.
    """
    path = output_path or new_workspace(spark, "conformance")
    typed = conform(_valid(spark, tables_dir, now)).select(
        "message_id", "route", "conforms", "error_code", "error_type", "error_message", "schema_error",
        F.when(~F.col("conforms"), F.col("data")).alias("data"))
    _once(typed).write.parquet(f"{path}/checked")
    checked = spark.read.parquet(f"{path}/checked")
    dead_letters_of(checked, now).write.parquet(f"{path}/dead_letters")
    return checked.select("message_id", "route", "conforms")


def dead_letters_of(df: DataFrame, now: Now = None) -> DataFrame:
    """Dead-letter rows of a routed and conformed frame: every error plus
    every valid event that does not fit its table schema."""
    now_col = clock(now)
    rejected = F.col("route") == S.ROUTE_ERROR
    schema_reject = ~rejected & ~F.coalesce(F.col("conforms"), F.lit(True))
    rows = df.where(rejected | schema_reject)
    code = F.when(rejected, F.col("error_code")).otherwise(F.lit("schema"))
    etype = F.when(rejected, F.col("error_type")).otherwise(F.lit(SCHEMA_ERROR))
    message = F.when(rejected, F.col("error_message")).otherwise(F.col("schema_error"))
    env = dead_letter_envelope(message, etype, F.col("data"), now_col)
    return rows.select("message_id", code.alias("error_code"), env.alias("envelope"),
                       F.col("data").alias("raw"))


def dead_letter_envelope_report(spark: SparkSession, tables_dir: str,
                                now: Now = None) -> DataFrame:
    """Envelope of each distinct message routed 'error'."""
    df = routed(spark, tables_dir, now).where(F.col("route") == S.ROUTE_ERROR)
    env = dead_letter_envelope(F.col("error_message"), F.col("error_type"), F.col("data"),
                               clock(now))
    return _once(df.select("message_id", "error_code", "error_type", "error_message",
                           env["raw_data"].alias("raw_data"),
                           env["timestamp"].alias("timestamp")))


def encode_dead_letters(spark: SparkSession, tables_dir: str, now: Now = None) -> DataFrame:
    """UTF-8 JSON bytes of each error envelope, ready to publish."""
    df = routed(spark, tables_dir, now).where(F.col("route") == S.ROUTE_ERROR)
    env = dead_letter_envelope(F.col("error_message"), F.col("error_type"), F.col("data"),
                               clock(now))
    return _once(df.select("message_id", encode_envelope(env).alias("payload")))


def add_ingestion_timestamp(spark: SparkSession, tables_dir: str, now: Now = None) -> DataFrame:
    """The load time stamped on each valid event (the batch clock)."""
    df = _valid(spark, tables_dir, now)
    return _once(df.select("message_id", "route", clock(now).alias("ingestion_timestamp")))


def format_lake_record(spark: SparkSession, tables_dir: str, now: Now = None) -> DataFrame:
    """The JSON line each valid event gets in the lake."""
    df = _valid(spark, tables_dir, now)
    return _once(df.select("message_id", "route",
                           lake_line(F.col("payload"), F.col("route"), clock(now))
                           .alias("line")))


def tumbling_windows(spark: SparkSession, tables_dir: str, size_seconds: int = 60,
                     now: Now = None) -> DataFrame:
    """The fixed event-time window of each valid event."""
    df = _valid(spark, tables_dir, now)
    w = tumbling_window(F.col("event_time"), size_seconds)
    return _once(df.select("message_id", "route", w["start"].alias("window_start"),
                           w["end"].alias("window_end")))


# --- message-log reports ----------------------------------------------------

def _hour(ts: str) -> F.Column:
    return F.date_trunc("hour", F.col(ts))


def payload_size_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload bytes per route and arrival hour."""
    per_message = _once(routed(spark, tables_dir).select(
        "message_id", "route", _hour("publish_time").alias("hour_start"),
        F.octet_length("data").cast("bigint").alias("bytes")))
    return (per_message.groupBy("route", "hour_start")
            .agg(F.count("*").alias("messages"), F.sum("bytes").alias("total_bytes"),
                 F.max("bytes").alias("max_bytes"))
            .withColumn("mean_bytes", F.col("total_bytes") / F.col("messages")))


LATENESS_BUCKETS = ("no_time", "future", "on_time", "1m_1h", "1h_1d", "over_1d")


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far behind their event time valid events were published."""
    valid = _valid(spark, tables_dir).where(F.col("route") != S.ROUTE_ERROR)
    lag = (F.unix_micros(F.col("publish_time")) - F.unix_micros(F.col("event_time"))) / 1e6
    per_message = _once(valid.select("message_id", "route", "event_time_source",
                                     lag.alias("lag")))
    lag = F.col("lag")
    bucket = (F.when(F.col("event_time_source") == "fallback", F.lit("no_time"))
              .when(lag < -60, "future").when(lag < 60, "on_time")
              .when(lag < 3600, "1m_1h").when(lag < 86400, "1h_1d").otherwise("over_1d"))
    return (per_message.withColumn("bucket", bucket)
            .groupBy("route", "bucket")
            .agg(F.count("*").alias("messages"),
                 F.when(F.col("bucket") != "no_time",
                        F.floor(F.max("lag")).cast("bigint")).alias("max_lag_seconds")))


def _declared(route: str) -> tuple[str, ...]:
    return tuple(fld.name for fld in S.TABLES[route][1].fields)


def undeclared_keys_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level keys producers send that the route's table does not declare."""
    valid = _valid(spark, tables_dir)
    declared = F.when(F.col("route") == S.ROUTE_ORDER,
                      F.array(*[F.lit(k) for k in _declared(S.ROUTE_ORDER)])) \
        .when(F.col("route") == S.ROUTE_INVENTORY,
              F.array(*[F.lit(k) for k in _declared(S.ROUTE_INVENTORY)])) \
        .otherwise(F.array(*[F.lit(k) for k in _declared(S.ROUTE_ACTIVITY)]))
    extra = F.map_filter(J.as_map(F.col("payload")),
                         lambda k, _: ~F.array_contains(declared, k))
    keyed = valid.select("message_id", "route", F.explode(extra).alias("key", "value"))
    sized = keyed.select("message_id", "route", "key",
                         F.octet_length(F.to_json(F.col("value"))).cast("bigint")
                         .alias("bytes"))
    per_message = sized.dropDuplicates(["message_id", "key"])
    return per_message.groupBy("route", "key").agg(F.count("*").alias("messages"),
                                                   F.max("bytes").alias("max_bytes"))
