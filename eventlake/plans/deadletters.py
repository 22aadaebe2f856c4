"""Jobs over the dead-letter subscription (``dead_letters``).

Each row's ``data`` is a UTF-8 JSON envelope
``{error_message, error_type, raw_data, timestamp}``.  ``raw_data`` is
usually the printed form of the original bytes (``b'...'`` with backslash
escapes), otherwise plain text.  :func:`recover_original` turns it back into
bytes with built-in functions only: the literal is cut into tokens (an
escape or one character), each token becomes hex, and ``unhex`` joins them.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.route import decode_payload, parse_payload
from eventlake.functions import json as J
from eventlake.session import new_workspace
from eventlake.sources.tables import read_table, widen

Now = datetime | str | None

BYTES_LITERAL = r"(?s)^b(['\"])(.*)\1$"
TOKEN = r"(?s)\\x[0-9a-fA-F]{2}|\\.|."
# Single-character escapes of a printed byte string and the byte each stands for.
ESCAPES = {"\\n": "0a", "\\r": "0d", "\\t": "09", "\\\\": "5c", "\\'": "27", '\\"': "22",
           "\\a": "07", "\\b": "08", "\\f": "0c", "\\v": "0b", "\\0": "00"}


def _token_hex(tok: Column) -> Column:
    expr = F.when(tok.startswith("\\x") & (F.length(tok) == 4), F.lower(F.substring(tok, 3, 2)))
    for esc, hx in ESCAPES.items():
        expr = expr.when(tok == esc, F.lit(hx))
    return expr.otherwise(F.hex(F.encode(tok, "UTF-8")))


def literal_bytes(text: Column) -> Column:
    """Bytes of a printed byte-string literal ``b'...'``; NULL otherwise."""
    body = F.regexp_extract(text, BYTES_LITERAL, 2)
    tokens = F.regexp_extract_all(body, F.lit(TOKEN), 0)
    hexed = F.array_join(F.transform(tokens, _token_hex), "")
    return F.when(text.rlike(BYTES_LITERAL), F.unhex(hexed))


def recover_original(dead_letters: DataFrame) -> DataFrame:
    """Envelope fields and the original message bytes of each dead letter.

    Adds ``envelope_ok`` (data is a JSON object whose four envelope keys are
    strings), ``original_type``, ``original_message`` and ``data`` replaced
    by the recovered bytes (NULL when the envelope is not usable).
    """
    parsed = parse_payload(decode_payload(dead_letters.withColumnRenamed("data", "_envelope")
                                          .withColumn("data", F.col("_envelope"))))
    p = F.col("payload")
    keys = ("error_message", "error_type", "raw_data", "timestamp")
    strings = [J.kind(J.get(p, k)) == "string" for k in keys]
    ok = p.isNotNull() & F.col("_is_object")
    for s in strings:
        ok = ok & F.coalesce(s, F.lit(False))
    raw = F.try_variant_get(J.get(p, "raw_data"), "$", "string")
    original = F.coalesce(literal_bytes(raw), raw.cast("binary"))
    return parsed.select(
        *[c for c in dead_letters.columns if c != "data"],
        ok.alias("envelope_ok"),
        F.when(ok, F.try_variant_get(J.get(p, "error_type"), "$", "string")).alias("original_type"),
        F.when(ok, F.try_variant_get(J.get(p, "error_message"), "$", "string"))
        .alias("original_message"),
        F.when(ok, original).alias("data"))


def dead_letter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead letters per publish day and error type, with acknowledgements."""
    rows = read_table(spark, tables_dir, "dead_letters")
    parsed = parse_payload(decode_payload(rows))
    et = J.get(F.col("payload"), "error_type")
    error_type = F.when(F.col("payload").isNotNull() & F.col("_is_object")
                        & (J.kind(et) == "string"), F.try_variant_get(et, "$", "string"))
    acked = F.col("acked_at").isNotNull()
    wait = (F.unix_micros("acked_at") - F.unix_micros("publish_time")) / 1e6
    return (parsed.select(F.to_date("publish_time").alias("day"), error_type.alias("error_type"),
                          acked.alias("_acked"), F.when(acked, wait).alias("_wait"))
            .groupBy("day", "error_type")
            .agg(F.count("*").alias("letters"), F.count_if("_acked").alias("acked"),
                 F.avg("_wait").alias("mean_ack_seconds")))


def dead_letter_redrive(spark: SparkSession, tables_dir: str, now: Now = None,
                        output_root: str | None = None, run_name: str | None = None) -> DataFrame:
    """Run each dead letter's original message through ingestion again.

    Each run adds to ``output_root`` under a name of its own; giving the name of an
    earlier run replaces that run.

    Recovered valid events are appended to the typed tables and the lake of
    ``output_root`` (a scratch folder by default); messages that still fail
    go to that root's dead-letter table.
    """
    from eventlake.plans.ingest import ingest_frame
    from eventlake.sinks.outputs import read_routing
    recovered = recover_original(widen(read_table(spark, tables_dir, "dead_letters")))
    root = output_root or new_workspace(spark, "redrive")
    usable = recovered.where("envelope_ok").select("message_id", "publish_time", "data")
    run_name = run_name or f"redrive-{uuid.uuid4().hex}"
    ingest_frame(usable, root, run_name, now)
    routing = read_routing(spark, root).where(F.col("batch_id") == run_name).select("message_id", "route", "error_code")
    return recovered.select("message_id", "envelope_ok", "original_type", "original_message") \
        .join(routing, "message_id", "left")


# --- expected results as DuckDB SQL (tables as views under their names) -------

DEAD_LETTER_SUMMARY_SQL = """
WITH env AS (
  SELECT publish_time, acked_at, TRY_CAST(TRY(decode(data)) AS JSON) AS j FROM dead_letters)
SELECT CAST(publish_time AS DATE) AS day,
       CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.error_type') = 'VARCHAR'
            THEN json_extract_string(j, '$.error_type') END AS error_type,
       COUNT(*) AS letters, COUNT(acked_at) AS acked,
       AVG((epoch_us(acked_at) - epoch_us(publish_time)) / 1000000.0) AS mean_ack_seconds
FROM env GROUP BY 1, 2
"""
