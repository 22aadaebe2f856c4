"""eventlake: ingestion and reporting for online-shop events on Apache Spark.

JSON order, inventory and user-activity events arrive as a message stream or as
JSON Lines backfill files.  Every message is decoded, parsed, timed, validated
and routed by Spark column expressions (no Python UDF on the hot path).  Valid
events land in day-partitioned typed tables and a windowed JSON Lines lake;
rejects land in a dead-letter table with the reason.  Reporting jobs read the
typed tables and the message log.
"""

from eventlake.session import prepare_session, scratch_root

__all__ = ["prepare_session", "scratch_root"]
