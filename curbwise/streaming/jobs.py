"""Streaming and batch-range ingest.

Violation lines are read with Structured Streaming; every batch updates the
stored scored rows and cells. Which line of a detection counts is decided by
row_id, so the tables are those of one run over all lines, in whatever order
and files they arrived. Spark checkpoints the progress; after a restart no
line is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwise.operators import offenders as O
from curbwise.operators import reports as R
from curbwise.operators import zones as Z
from curbwise.operators.cleaning import SCORED_COLUMNS, ingest_violations
from curbwise.plans.inputs import violations_path
from curbwise.session import new_output_dir, use_bounded_tasks, use_utc
from curbwise.sources.violations import VIOLATIONS_SCHEMA, read_violations
from curbwise.streaming.tables import ScoredTables


def violation_stream(spark: SparkSession, source_dir: str, batch_bytes: int = 64 << 30) -> DataFrame:
    """Export files arriving in ``source_dir``: files named violations*.parquet, or part files in folders of such names."""
    stream = spark.readStream.schema(VIOLATIONS_SCHEMA).option("maxBytesPerTrigger", batch_bytes)
    return stream.parquet(f"{source_dir.rstrip('/')}/violations*.parquet")


def run_scoring_stream(spark: SparkSession, source_dir: str, work_dir: str, batch_bytes: int = 64 << 30) -> ScoredTables:
    """Takes in every line available in ``source_dir`` and stops.

    Calling it again with the same ``work_dir`` goes on where it stopped and
    only reads files that arrived since. A batch takes files of about
    ``batch_bytes``, one file at least.
    """
    use_utc(spark)
    state = ScoredTables(spark, f"{work_dir}/state")
    query = (
        violation_stream(spark, source_dir, batch_bytes)
        .writeStream.foreachBatch(lambda lines, batch: state.add(lines, batch) and None)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state


def _stream(spark: SparkSession, data_dir: str, work_dir: str | None) -> ScoredTables:
    return run_scoring_stream(spark, data_dir, work_dir or new_output_dir(spark, "violation_stream"))


def _streamed(spark: SparkSession, data_dir: str, work_dir: str | None, report: Callable[[DataFrame], DataFrame]) -> DataFrame:
    return report(_stream(spark, data_dir, work_dir).scored_rows())


def stream_scored_violations_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    return _streamed(spark, data_dir, work_dir, lambda rows: rows.select(*SCORED_COLUMNS))


def stream_zone_stats_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    return _stream(spark, data_dir, work_dir).cell_profiles().select(*Z.ZONE_STATS_COLUMNS)


def stream_station_summary_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    return _streamed(spark, data_dir, work_dir, R.station_summary)


def stream_daily_trend_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    date = F.date_format("date", "yyyy-MM-dd").alias("date")
    return _streamed(spark, data_dir, work_dir, lambda rows: R.daily_trend(rows).select(date, "total_CIS", "violation_count"))


def stream_hour_dow_heatmap_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    return _streamed(spark, data_dir, work_dir, R.hour_dow_heatmap)


def stream_offender_stats_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    return _streamed(spark, data_dir, work_dir, lambda rows: O.offender_stats(rows).drop("sum_h"))


def merge_new_lines(state: ScoredTables, raw: DataFrame, n_batches: int = 1) -> None:
    """Takes in the lines after the last row_id of ``state``, in consecutive ranges of row_id.

    The boundaries come from approximate row_id quantiles (a few numbers);
    any boundaries give the same tables. Each commit stores its range, so a
    later run goes on after it, and one without new lines changes nothing.
    """
    use_bounded_tasks(raw)
    done = state.commits()
    last = max((c["last_row_id"] for c in done if c["last_row_id"] is not None), default=None)
    left = raw if last is None else raw.where(F.col("row_id") > last)
    cuts = left.approxQuantile("row_id", [i / n_batches for i in range(n_batches + 1)], 0.001)
    if not cuts:
        return
    bounds = [None, *sorted({int(c) for c in cuts[1:-1]}), None]
    for batch, (low, high) in enumerate(zip(bounds, bounds[1:]), len(done)):
        part = left if low is None else left.where(F.col("row_id") >= low)
        state.add(part if high is None else part.where(F.col("row_id") < high), batch)


def incremental_violation_merge_job(spark: SparkSession, data_dir: str, n_batches: int = 4, work_dir: str | None = None) -> DataFrame:
    """Merges the export's new lines into the stored scored table, batch by batch in order of row_id."""
    use_utc(spark)
    state = ScoredTables(spark, f"{work_dir or new_output_dir(spark, 'incremental_violation_merge')}/state")
    merge_new_lines(state, read_violations(spark, violations_path(data_dir)), n_batches)
    return state.scored_rows().select(*SCORED_COLUMNS)


def daily_refresh_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Takes the newest lines into the stored tables; returns the cells whose priority tier changed with them.

    The newest lines are those from the first one detected on the last date;
    earlier lines that the tables lack are taken in before. Running it again
    on the same lines changes no table and gives the same rows.
    """
    use_utc(spark)
    raw = read_violations(spark, violations_path(data_dir))
    days = ingest_violations(raw).where("created_ts IS NOT NULL").groupBy(F.to_date("created_ts").alias("day")).agg(F.min("row_id"))
    newest = days.orderBy(F.desc("day")).first()
    start = newest[1] if newest else 0
    state = ScoredTables(spark, f"{work_dir or new_output_dir(spark, 'daily_refresh')}/state")
    merge_new_lines(state, raw.where(F.col("row_id") < start))
    merge_new_lines(state, raw)
    return Z.tier_changes(state.hotspot_zones(before=start), state.hotspot_zones(), state.scored_rows().where(F.col("row_id") >= start))
