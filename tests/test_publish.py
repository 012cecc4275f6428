"""The whole batch run: every output published together, from the same lines."""

from pyspark.sql import functions as F

from curbwise.plans.publish_jobs import publish_analysis_job, published
from rows import frame

OUTPUTS = {
    "hotspot_zones", "priority_zones", "station_summary", "violation_breakdown", "vehicle_breakdown",
    "hour_dow_heatmap", "daily_trend", "score_distribution", "dataset_profile", "cell_concentration",
    "offender_report", "run_summary", "forecast_training", "encode_categories", "patrol_routes",
}


def test_outputs_agree_and_a_later_run_replaces_them(spark, tiny_dir, tmp_path):
    catalog = str(tmp_path / "catalog")
    first = {r.output: r.n_rows for r in publish_analysis_job(spark, tiny_dir, catalog).collect()}
    assert set(first) == OUTPUTS
    assert first == {name: published(spark, name, catalog).count() for name in OUTPUTS}
    daily = published(spark, "daily_trend", catalog).agg(F.sum("total_CIS")).first()[0]
    cells = published(spark, "hour_dow_heatmap", catalog)
    hours = [F.sum(c) for c in cells.columns if c != "dow"]
    assert round(daily, 2) == round(sum(cells.agg(*hours).first()), 2)

    lines = spark.read.parquet(f"{tiny_dir}/violations.parquet")
    again = lines.withColumn("row_id", F.col("row_id") + 10**9)
    lines.union(again).write.parquet(str(tmp_path / "twice" / "violations.parquet"))
    second = {r.output: r.n_rows for r in publish_analysis_job(spark, str(tmp_path / "twice"), catalog).collect()}
    assert second == first
    assert published(spark, "run_summary", catalog).first().raw_rows > lines.count()


def test_no_lines(spark, tmp_path):
    frame(spark, []).write.parquet(str(tmp_path / "none" / "violations.parquet"))
    listed = publish_analysis_job(spark, str(tmp_path / "none"), str(tmp_path / "catalog"))
    rows = {r.output: r.n_rows for r in listed.collect()}
    assert set(rows) == OUTPUTS
    assert rows["hotspot_zones"] == rows["patrol_routes"] == rows["forecast_training"] == 0
