"""Compare each job that has a SQL equivalent with its reference query in DuckDB."""

import pytest

from fleetwake.plans import (
    driving,
    encounters,
    enrichment,
    feed,
    fleet,
    maps,
    positions,
    quality,
    replay,
    retention,
    routes,
    speeds,
    stage,
    store_upkeep,
    trackers,
    tracks,
    trips,
    visits,
)
from fleetwake.streaming import (
    consumer,
    end_to_end,
    enricher,
    fleet_minutes,
    geofence,
    quarantine,
    radius_history,
    recent_speed,
    sessions,
    silence,
    stage_report,
    windows,
)
from tests.comparing import assert_tables_equal, run_sql
from tests.running import results_ahead

JOB_SQL = {
    enricher.enricher_job: enricher.ENRICHED_STREAM_SQL,
    enricher.stream_enrich_dedup: enricher.FIRST_PAIRS_SQL,
    enricher.stream_enrich_long_wait: enricher.ENRICHED_STREAM_SQL,
    quarantine.enricher_quarantine: quarantine.QUARANTINED_SQL,
    consumer.consumer_job: consumer.ALL_RECORDS_SQL,
    consumer.stream_total_distance: consumer.TOTAL_DISTANCE_SQL,
    consumer.stream_avg_speed: consumer.AVERAGE_SPEED_SQL,
    consumer.stream_fastest_vehicle: consumer.FASTEST_VEHICLE_SQL,
    consumer.stream_radius_check: consumer.RADIUS_CHECK_SQL,
    consumer.stream_latest_position: consumer.LATEST_POSITIONS_SQL,
    consumer.stream_location_counts: consumer.LOCATION_COUNTS_SQL,
    end_to_end.telemetry_end_to_end: end_to_end.END_TO_END_TOTALS_SQL,
    windows.stream_avg_speed_sliding: windows.SLIDING_AVERAGES_SQL,
    windows.stream_fastest_closed_minutes: windows.CLOSED_MINUTES_SQL,
    fleet_minutes.stream_fleet_by_minute: fleet_minutes.FLEET_MINUTES_SQL,
    radius_history.stream_radius_by_batch: radius_history.RADIUS_HISTORY_SQL,
    recent_speed.stream_recent_speed: recent_speed.RECENT_SPEEDS_SQL,
    sessions.stream_driving_sessions: sessions.SESSIONS_SQL,
    geofence.stream_geofence_alerts: geofence.GEOFENCE_EVENTS_SQL,
    silence.stream_silence_alerts: silence.SILENCES_SQL,
    feed.parse_location_messages: feed.PARSED_MESSAGES_SQL,
    feed.feed_health_by_minute: feed.FEED_HEALTH_SQL,
    feed.late_fix_report: feed.LATE_FIXES_SQL,
    quality.validate_fixes: quality.VERDICTS_SQL,
    quality.enrichment_coverage: quality.PAIRING_COVERAGE_SQL,
    quality.position_spikes: quality.POSITION_SPIKES_SQL,
    quality.shared_vehicle_ids: quality.SHARED_IDS_SQL,
    enrichment.previous_fix_motion: enrichment.PREVIOUS_FIX_MOTION_SQL,
    enrichment.enrich_backfill: enrichment.BACKFILLED_SQL,
    enrichment.enrich_archived_messages: enrichment.ENRICHED_ARCHIVE_SQL,
    stage.sink_reconciliation: stage.RECONCILIATION_SQL,
    stage.stage_catch_up: stage.CAUGHT_UP_SQL,
    stage.stage_compaction: stage.DEDUPLICATED_STAGE_SQL,
    store_upkeep.upsert_summary_fields: store_upkeep.UPDATED_SUMMARIES_SQL,
    store_upkeep.vehicle_summary_rebuild: store_upkeep.REBUILT_SUMMARIES_SQL,
    store_upkeep.vehicle_totals_accumulate: store_upkeep.ACCUMULATED_TOTALS_SQL,
    store_upkeep.fastest_store_merge: store_upkeep.MERGED_FASTEST_SQL,
    speeds.max_speed_by_minute: speeds.MINUTE_PEAKS_SQL,
    speeds.top_vehicles_by_minute: speeds.TOP_VEHICLES_SQL,
    speeds.avg_speed_trailing: speeds.TRAILING_AVERAGE_SQL,
    fleet.vehicle_daily_report: fleet.DAILY_ACTIVITY_SQL,
    fleet.fleet_rollup: fleet.ACTIVITY_BY_PERIOD_SQL,
    driving.speeding_episodes: driving.SPEEDING_SQL,
    driving.harsh_speed_changes: driving.HARSH_CHANGES_SQL,
    driving.vehicle_stops: driving.STOPS_SQL,
    positions.latest_position: positions.LATEST_POSITION_SQL,
    positions.vehicles_within_radius: positions.WITHIN_RADIUS_SQL,
    positions.nearest_vehicles: positions.NEAREST_VEHICLES_SQL,
    visits.location_visits: visits.VISITS_SQL,
    visits.location_hourly_traffic: visits.HOURLY_TRAFFIC_SQL,
    trips.vehicle_trips: trips.TRIPS_SQL,
    trips.trip_origin_destination: trips.TRIP_FLOWS_SQL,
    tracks.track_resample: tracks.RESAMPLED_SQL,
    maps.speed_heatmap: maps.HEATMAP_SQL,
    maps.congested_cells: maps.CONGESTION_SQL,
    maps.stop_area_clusters: maps.STOP_AREAS_SQL,
    routes.travel_time_from_start: routes.TRAVEL_TIMES_SQL,
    routes.next_cell_model: routes.NEXT_CELLS_SQL,
    encounters.vehicle_encounters: encounters.ENCOUNTERS_SQL,
    encounters.convoy_groups: encounters.CONVOYS_SQL,
    consumer.consume_archived_messages: consumer.ALL_RECORDS_SQL,
    feed.enricher_wait_tradeoff: feed.LATE_FIXES_BY_WAIT_SQL,
    trackers.tracker_clock_offsets: trackers.CLOCK_OFFSETS_SQL,
    trackers.signal_dead_zones: trackers.DEAD_ZONES_SQL,
    trackers.mirrored_vehicle_ids: trackers.MIRRORED_IDS_SQL,
    driving.vehicle_safety_report: driving.SAFETY_METRICS_SQL,
    visits.location_peak_occupancy: visits.PEAK_OCCUPANCY_SQL,
    replay.replay_archived_fixes: replay.REPLAYED_SQL,
    feed.topic_offset_gaps: feed.OFFSET_GAPS_SQL,
    stage.distance_inflation: stage.DISTANCE_BREAKDOWN_SQL,
    stage_report.live_stage_report: stage_report.RANGE_TOTALS_SQL,
    retention.stage_retention: retention.MINUTE_TIERS_SQL,
    retention.vehicle_erasure: retention.REMAINING_RECORDS_SQL,
}

SETUPS = {
    "fleet": ("spark", "fleet_dir"),
    "awkward": ("spark", "awkward_dir"),
    "awkward_at_scale": ("large_scale_spark", "awkward_dir"),
}


@pytest.fixture(scope="module", params=SETUPS)
def runs(request):
    spark, data_dir = map(request.getfixturevalue, SETUPS[request.param])
    with results_ahead(request, spark, data_dir) as results:
        yield data_dir, results


@pytest.mark.parametrize("job", JOB_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(runs, job):
    data_dir, results = runs
    assert_tables_equal(results[job].result(), run_sql(JOB_SQL[job], data_dir))
