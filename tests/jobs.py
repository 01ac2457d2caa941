"""The named jobs with a reference SQL statement, for the comparison tests."""

from fleetlake.plans import archive as ar
from fleetlake.plans import mileage as mi
from fleetlake.plans import routes as rt
from fleetlake.plans import sketches as sk
from fleetlake.plans import warehouse as wh
from fleetlake.streaming import messages as sm

WITH_SQL = {
    "warehouse_channel_profile": (wh.warehouse_channel_profile, wh.WAREHOUSE_CHANNEL_PROFILE_SQL),
    "channel_correlation": (wh.channel_correlation, wh.CHANNEL_CORRELATION_SQL),
    "channel_range_violations": (wh.channel_range_violations, wh.CHANNEL_RANGE_VIOLATIONS_SQL),
    "fleet_daily_channel_means": (wh.fleet_daily_channel_means, wh.FLEET_DAILY_CHANNEL_MEANS_SQL),
    "sensor_day_stats": (wh.sensor_day_stats, wh.SENSOR_DAY_STATS_SQL),
    "hour_partition_sizes": (wh.hour_partition_sizes, wh.HOUR_PARTITION_SIZES_SQL),
    "speed_band_histogram": (wh.speed_band_histogram, wh.SPEED_BAND_HISTOGRAM_SQL),
    "channel_outliers": (wh.channel_outliers, wh.CHANNEL_OUTLIERS_SQL),
    "drive_sessions": (wh.drive_sessions, wh.DRIVE_SESSIONS_SQL),
    "sensor_gaps": (wh.sensor_gaps, wh.SENSOR_GAPS_SQL),
    "rolling_speed_mean": (wh.rolling_speed_mean, wh.ROLLING_SPEED_MEAN_SQL),
    "quality_checks": (wh.quality_checks, wh.quality_checks_sql()),
    "sensor_hourly_coverage": (wh.sensor_hourly_coverage, wh.SENSOR_HOURLY_COVERAGE_SQL),
    "archive_recovery": (ar.archive_recovery, ar.ARCHIVE_RECOVERY_SQL),
    "archive_batch_audit": (ar.archive_batch_audit, ar.ARCHIVE_BATCH_AUDIT_SQL),
    "archive_warehouse_reconcile": (ar.archive_warehouse_reconcile, ar.ARCHIVE_WAREHOUSE_RECONCILE_SQL),
    "backfill_hours_from_archive": (ar.backfill_hours_from_archive, ar.BACKFILL_HOURS_FROM_ARCHIVE_SQL),
    "warehouse_gap_fill": (ar.warehouse_gap_fill, ar.WAREHOUSE_GAP_FILL_SQL),
    "sensor_daily_distance": (mi.sensor_daily_distance, mi.SENSOR_DAILY_DISTANCE_SQL),
    "unified_readings": (rt.unified_readings, rt.UNIFIED_READINGS_SQL),
    "log_message_overlap": (rt.log_message_overlap, rt.LOG_MESSAGE_OVERLAP_SQL),
    "stream_ingest": (sm.stream_ingest, sm.STREAM_INGEST_SQL),
    "stream_warehouse_load": (sm.stream_warehouse_load, sm.STREAM_WAREHOUSE_LOAD_SQL),
    "stream_relay": (sm.stream_relay, sm.STREAM_RELAY_SQL),
    "stream_dedupe_messages": (sm.stream_dedupe_messages, sm.STREAM_DEDUPE_MESSAGES_SQL),
    "sensor_latest_state": (sm.sensor_latest_state, sm.SENSOR_LATEST_STATE_SQL),
    "stream_hourly_stats": (sm.stream_hourly_stats, sm.STREAM_HOURLY_STATS_SQL),
    "minute_window_stream": (sm.minute_window_stream, sm.MINUTE_WINDOW_STREAM_SQL),
}

WITHOUT_SQL = {
    "channel_range_profile": sk.channel_range_profile,
    "replay_missed_readings": rt.replay_missed_readings,
    "channel_profile_approx": wh.channel_profile_approx,
    "sensor_speed_percentiles_approx": wh.sensor_speed_percentiles_approx,
}

ALL_JOBS = {**{k: v[0] for k, v in WITH_SQL.items()}, **WITHOUT_SQL}
