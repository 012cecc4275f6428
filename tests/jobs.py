"""Name → job function for every query that has expected-result SQL."""

from curbwise.plans import cleaning_jobs as C
from curbwise.plans import forecast_jobs as X
from curbwise.plans import network_jobs as N
from curbwise.plans import report_jobs as R
from curbwise.plans import run_jobs as U
from curbwise.plans import zone_jobs as Z
from curbwise.streaming import jobs as S

JOBS = {
    "ingest_violations": C.ingest_violations_job,
    "dedupe_events": C.dedupe_events_job,
    "parse_violation_labels": C.parse_violation_labels_job,
    "clean_violations": C.clean_violations_job,
    "label_severity": C.label_severity_job,
    "score_violations": C.score_violations_job,
    "assign_grid_cells": C.assign_grid_cells_job,
    "removed_violations": C.removed_violations_job,
    "zone_stats": Z.zone_stats_job,
    "zone_modes": Z.zone_modes_job,
    "dominant_label": Z.dominant_label_job,
    "hotspot_zones": Z.hotspot_zones_job,
    "zone_subscores": Z.zone_subscores_job,
    "tier_summary": Z.tier_summary_job,
    "priority_zones": Z.priority_zones_job,
    "search_zones": Z.search_zones_job,
    "top_critical": Z.top_critical_job,
    "station_top_critical": Z.station_top_critical_job,
    "zone_leaderboard": Z.zone_leaderboard_job,
    "cell_concentration": Z.cell_concentration_job,
    "multi_resolution_zones": Z.multi_resolution_zones_job,
    "monthly_hotspot_zones": Z.monthly_hotspot_zones_job,
    "score_distribution": R.score_distribution_job,
    "dataset_profile": R.dataset_profile_job,
    "hour_dow_heatmap": R.hour_dow_heatmap_job,
    "hourly_profile": R.hourly_profile_job,
    "station_summary": R.station_summary_job,
    "violation_breakdown": R.violation_breakdown_job,
    "vehicle_breakdown": R.vehicle_breakdown_job,
    "daily_trend": R.daily_trend_job,
    "station_daily_trend": R.station_daily_trend_job,
    "time_bucket_profile": R.time_bucket_profile_job,
    "top_labels": R.top_labels_job,
    "top_stations": R.top_stations_job,
    "top_vehicle_types_with_rest": R.top_vehicle_types_with_rest_job,
    "deterrence_scenarios": R.deterrence_scenarios_job,
    "offender_stats": R.offender_stats_job,
    "chronic_share": R.chronic_share_job,
    "top_share": R.top_share_job,
    "lorenz_curve": R.lorenz_curve_job,
    "top_offenders": R.top_offenders_job,
    "zone_hour_series": X.zone_hour_series_job,
    "lag_features": X.lag_features_job,
    "lag_features_clock": X.lag_features_clock_job,
    "time_series_folds": X.time_series_folds_job,
    "encode_categories": X.encode_categories_job,
    "forecast_features": X.forecast_features_job,
    "regression_metrics": X.regression_metrics_job,
    "network_scope": N.network_scope_job,
    "road_network_scope": N.road_network_scope_job,
    "node_degree": N.node_degree_job,
    "zone_nearest_node": N.zone_nearest_node_job,
    "hotspot_zones_network": N.hotspot_zones_network_job,
    "street_impact": N.street_impact_job,
    "distance_matrix": N.distance_matrix_job,
    "run_summary": U.run_summary_job,
    "stream_scored_violations": S.stream_scored_violations_job,
    "stream_zone_stats": S.stream_zone_stats_job,
    "stream_station_summary": S.stream_station_summary_job,
    "stream_daily_trend": S.stream_daily_trend_job,
    "stream_hour_dow_heatmap": S.stream_hour_dow_heatmap_job,
    "stream_offender_stats": S.stream_offender_stats_job,
    "incremental_violation_merge": S.incremental_violation_merge_job,
    "zone_week_trend": R.zone_week_trend_job,
    "station_chronic_offenders": R.station_chronic_offenders_job,
    "zone_label_mix": Z.zone_label_mix_job,
}
