"""Gap filling and the routes on hand-made rows: second runs add nothing, and counts add up."""

import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fleetlake.plans import archive as ar
from fleetlake.plans import routes as rt
from fleetlake.sources import tables


def test_a_second_gap_fill_appends_nothing(spark, odd):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/warehouse"
    ar.write_hour_partitions(tables.warehouse(spark, odd), table)
    before = spark.read.parquet(table).count()
    added = ar.warehouse_gap_fill(spark, odd, table).count()
    assert added > 0
    assert spark.read.parquet(table).count() == before + added
    assert ar.warehouse_gap_fill(spark, odd, table).count() == 0
    assert spark.read.parquet(table).count() == before + added


def test_every_route_keeps_its_number_of_readings(spark, odd):
    merged = rt.unified_readings(spark, odd)
    sums = merged.agg(F.sum("log_rows"), F.sum("message_rows"), F.sum("archive_rows")).first()
    routes = rt.logged_readings(spark, odd), rt.messaged_readings(spark, odd), tables.archive(spark, odd)
    assert list(sums) == [r.count() for r in routes]
    assert merged.count() == merged.select(*rt.READING).distinct().count()


def test_replayed_readings_are_not_replayed_again(spark, odd):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("log_lines", "device_sensors", "sensor_messages"):
        pq.write_table(pq.read_table(f"{odd}/{name}.parquet"), f"{folder}/{name}.parquet")
    messages = pq.read_table(f"{odd}/device_messages.parquet")
    pq.write_table(messages, f"{folder}/device_messages.parquet")
    first = rt.replay_missed_readings(spark, folder).orderBy("source_file", "line_no").collect()
    assert first and len({(r.source_file, r.line_no) for r in first}) == len(first)
    arrived = pa.table(
        {
            "message_id": [f"9{i}" for i in range(len(first))],
            "topic": [r.topic for r in first],
            "clientid": [r.sensorID for r in first],
            "publish_time": pa.array([r.dateHour for r in first], pa.timestamp("us")).cast(messages.schema.field("publish_time").type),
            "payload": [bytes(r.payload) for r in first],
        }
    ).cast(messages.schema)
    pq.write_table(pa.concat_tables([messages, arrived]), f"{folder}/device_messages.parquet")
    assert rt.replay_missed_readings(spark, folder).count() == 0
