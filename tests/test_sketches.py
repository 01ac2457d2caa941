"""Profiles from merged sketches against exact ones."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fleetlake.plans.sketches import channel_range_profile, hourly_sketches, profile_hours
from fleetlake.schema import CHANNELS
from fleetlake.sources import tables


def test_quartiles_are_within_one_percent_of_the_rank(spark, sf01):
    readings = pq.read_table(f"{sf01}/warehouse_readings.parquet").to_pandas()
    hours = readings["dateHour"].dt.strftime("%Y-%m-%d-%H")
    some = readings[(hours >= "2026-03-10-00") & (hours <= "2026-03-16-23")]
    rows = {r.channel: r for r in channel_range_profile(spark, sf01).collect()}
    assert set(rows) == set(CHANNELS)
    for channel, row in rows.items():
        values = some[channel].dropna()
        assert (row.n, row.min, row.max) == (len(values), values.min(), values.max())
        assert abs(row.mean - values.mean()) <= 1e-9 * max(1, abs(values.mean()))
        for q, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert (values < value).mean() <= q + 0.01 and (values > value).mean() <= 1 - q + 0.01


def test_a_new_hour_only_adds_its_sketch(spark, odd):
    readings = tables.warehouse(spark, odd)
    old = F.coalesce(F.col("dateHour") < "2026-03-15", F.lit(True))
    apart = hourly_sketches(readings.where(old)).unionByName(hourly_sketches(readings.where(~old)))
    columns = ("channel", "n", "min", "max")
    assert set(profile_hours(apart).select(*columns).collect()) == set(profile_hours(hourly_sketches(readings)).select(*columns).collect())
