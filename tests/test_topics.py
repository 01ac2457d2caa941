"""Streaming jobs publish through any topic writer, and keep running when asked."""

import tempfile

from fleetlake.sources.tables import read_table
from fleetlake.streaming import messages as sm


def test_relay_publishes_through_a_writer_and_keeps_running(spark, odd):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sent = []
    query = sm.relay_stream(spark, odd, root, publish=lambda messages, batch_id: sent.append((batch_id, messages.count())), trigger="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert [n for _, n in sent] == [sm.stream_relay(spark, odd).count()]
