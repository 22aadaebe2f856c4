"""Structured Streaming jobs over the live message log.

Each job reads new message-log files with a checkpoint, leaves out messages
that an earlier batch had, and routes with the same column expressions as the
batch jobs.  Every micro-batch writes its own sums under its batch id, and the
current result is their total, so late events still count.
"""

from eventlake.streaming.enrichment import stream_order_enrichment
from eventlake.streaming.jobs import (dedupe_redelivered_messages, stream_activity_sessions,
                                      stream_alert_evaluation, stream_order_throughput,
                                      stream_route_counts_windowed)
from eventlake.streaming.stalled import stalled_orders

__all__ = ["dedupe_redelivered_messages", "stalled_orders", "stream_activity_sessions", "stream_alert_evaluation",
           "stream_order_throughput", "stream_route_counts_windowed"]
