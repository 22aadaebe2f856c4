"""Recovering original bytes from dead-letter envelopes.

The envelopes and payloads here are made up for the tests; one holds
deliberately invalid UTF-8 bytes in its printed form.
"""

import json

from eventlake.plans.deadletters import recover_original


def _letter(raw_data):
    envelope = {"error_message": "m", "error_type": "ValueError", "raw_data": raw_data,
                "timestamp": "2026-12-01T00:00:00+00:00"}
    return bytearray(json.dumps(envelope).encode())


def test_recovers_printed_bytes_and_plain_text(spark):
    original = b'{"a": "x\\n", "b": "\xff", "c": \'q\'}'
    rows = [(1, _letter(repr(original))), (2, _letter('{"event_type": "order"}')),
            (3, bytearray(b"not an envelope")), (4, _letter(repr(b'tab\there\\slash')))]
    df = spark.createDataFrame(rows, "message_id bigint, data binary")
    out = {r.message_id: r for r in recover_original(df).collect()}
    assert bytes(out[1].data) == original
    assert bytes(out[2].data) == b'{"event_type": "order"}'
    assert out[3].envelope_ok is False and out[3].data is None
    assert bytes(out[4].data) == b"tab\there\\slash"
    assert out[1].original_type == "ValueError" and out[1].original_message == "m"
