"""Results do not depend on how the input is split or how many ranges an operator uses."""

from pyspark.sql import functions as F

from fleetlake.operators import messages as msg
from fleetlake.operators.ranking import exact_quantiles, global_ordinal
from fleetlake.operators.timeline import trailing_mean
from fleetlake.sources import tables


def _rows(df):
    def norm(v):
        return "NaN" if isinstance(v, float) and v != v else v

    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def test_quantiles_and_ordinals_ignore_range_count(spark, odd):
    wh = tables.warehouse(spark, odd).select("clientid", "gpsSpeed", "Pump_Speed")
    a = exact_quantiles(wh, ["clientid"], "Pump_Speed", [0.1, 0.5, 0.9], ["a", "b", "c"], partitions=2)
    b = exact_quantiles(wh.repartition(13), ["clientid"], "Pump_Speed", [0.1, 0.5, 0.9], ["a", "b", "c"], partitions=11)
    assert _rows(a) == _rows(b)
    keyed = tables.log_lines(spark, odd).select("source_file", "generation", "line_no")
    x = global_ordinal(keyed, ["source_file", "generation", "line_no"], partitions=3)
    y = global_ordinal(keyed.repartition(7), ["source_file", "generation", "line_no"], partitions=17)
    assert _rows(x) == _rows(y)


def test_trailing_mean_ignores_range_count(spark, odd):
    wh = tables.warehouse(spark, odd).withColumnRenamed("clientid", "sensorID")
    a = trailing_mean(wh, partitions=2).withColumn("rolling_mean", F.round("rolling_mean", 9))
    b = trailing_mean(wh.repartition(9), partitions=23).withColumn("rolling_mean", F.round("rolling_mean", 9))
    assert _rows(a) == _rows(b)


def test_parse_ignores_input_layout(spark, odd):
    m = tables.messages(spark, odd)
    cols = ["message_id", "reason", "bad_fields", "dateHour", "sensorID", "gpsSpeed", "Gear"]
    a = msg.parse_for_warehouse(m).select(*cols)
    b = msg.parse_for_warehouse(m.repartition(5, "clientid")).select(*cols)
    assert _rows(a) == _rows(b)
