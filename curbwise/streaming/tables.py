"""Tables that are kept up to date batch by batch: scored rows, the profile of every cell, and the ranked zones.

Each batch appends its changes: a row that now counts, and a row that no longer
does because an earlier line of the same detection arrived late. Cells are
kept as counts of their values (dates, vehicles, scores, addresses…), which
changes of both signs add up in; from these, only the cells that a batch
touches are worked out anew. A batch's tables count once it is committed. They equal those of
one run over all lines, in whatever order and batches they came.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbwise.operators import cleaning as C
from curbwise.operators import zones as Z
from curbwise.streaming.state import LINE_SCHEMA, LandedLines

CELL = ["cluster_id", "lat_idx", "lon_idx"]
VALUE_SCHEMA = "cluster_id string, lat_idx long, lon_idx long, kind string, value string, n long"
TOTALS = ["total_violations", "sum_h", "max_h", "n_days_active", "n_unique_vehicles"]
CELL_SCHEMA = T.StructType(
    [T.StructField("cluster_id", T.StringType()), *[T.StructField(c, T.LongType()) for c in (*CELL[1:], *TOTALS)]]
    + [T.StructField(c, T.StringType()) for c in Z.MODE_DEFAULTS]
)


class ScoredTables(LandedLines):
    """Landed lines with the scored rows and cells they amount to, both stored."""

    def commits(self) -> list[dict]:
        """What each committed batch says of itself, in order of the batches."""
        fs, marker = self._marker(0)
        if not fs.exists(marker.getParent()):
            return []
        rows = self.spark.read.schema("batch long, attempt string, first_row_id long, last_row_id long").json(f"{self.path}/commits")
        return [r.asDict() for r in rows.orderBy("batch").toLocalIterator()]

    def _note(self, batch: int, attempt: str) -> str:
        first, last = self._attempt_lines(attempt).agg(F.min("row_id"), F.max("row_id")).first()
        return json.dumps({"batch": batch, "attempt": attempt, "first_row_id": first, "last_row_id": last})

    def _table(self, name: str, schema, attempts: list[str]) -> DataFrame:
        if not attempts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{name}/attempt={a}" for a in attempts])

    def _derive(self, attempt: str) -> None:
        done = [c["attempt"] for c in self.commits()]
        self._changes(attempt, done).write.parquet(f"{self.path}/changes/attempt={attempt}")
        self._cell_values(attempt).write.parquet(f"{self.path}/cell_values/attempt={attempt}")
        self._cells(attempt, done).write.parquet(f"{self.path}/cells/attempt={attempt}")
        ranked = Z.ranked_profiles(self._profiles([attempt]), self.cfg)
        Z.tag_by_rank(ranked).select(*Z.HOTSPOT_COLUMNS).write.parquet(f"{self.path}/zones/attempt={attempt}")

    def _changes(self, attempt: str, done: list[str]) -> DataFrame:
        """Scored rows to add (sign 1) and to take back (sign -1) because of a new batch of lines.

        Lines of one detection have the same time, so only earlier lines from
        the batch's span of time are looked at, and of these only the ones that
        share a detection with the batch are shuffled.
        """
        keys = list(C.DEDUP_KEYS)
        rest = [c for c in LINE_SCHEMA.names if c not in keys and c not in ("row_id", "batch")]
        new = self._attempt_lines(attempt).withColumn("fresh", F.lit(True))
        low, high = new.agg(F.min("created_ts"), F.max("created_ts")).first()
        lines = new
        if done and low is not None:
            detection = F.xxhash64(*keys).alias("detection")
            known = self._table("lines", LINE_SCHEMA, done).where(F.col("created_ts").between(low, high)).withColumn("fresh", F.lit(False))
            lines = new.union(known.withColumn("detection", detection).join(new.select(detection).distinct(), "detection", "left_semi").drop("detection"))
        first = lambda when: F.min(F.when(when, F.struct("row_id", *rest)))
        found = lines.groupBy(*keys).agg(first(F.col("fresh")).alias("now"), first(~F.col("fresh")).alias("before"))
        found = found.where("now IS NOT NULL AND (before IS NULL OR now.row_id < before.row_id)")
        side = lambda sign, line: F.struct(F.lit(sign).alias("sign"), F.col(line).alias("line"))
        sides = F.array(side(1, "now"), side(-1, "before"))
        signed = found.select(*keys, F.inline(sides)).where("line IS NOT NULL").select(*keys, "line.*", "sign")
        return C.score_detections(signed, self.cfg, ["sign"])

    def _cell_values(self, attempt: str) -> DataFrame:
        """How a batch changes the number of rows of each cell with each value."""
        changes = self.spark.read.parquet(f"{self.path}/changes/attempt={attempt}")
        sources = {"date": "date", "vehicle": "vehicle_number", "cis": "cis_h", **Z.MODE_SOURCES}
        pair = lambda kind, value: F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("value"))
        values = F.concat(F.array(*[pair(k, F.col(c)) for k, c in sources.items()]), F.transform("labels", lambda x: pair("dominant_violation_type", x)))
        counts = changes.select(*CELL, "sign", F.inline(values)).where("value IS NOT NULL").groupBy(*CELL, "kind", "value").agg(F.sum("sign").alias("n"))
        return counts.where("n <> 0")

    def _cells(self, attempt: str, done: list[str]) -> DataFrame:
        """All cells, those that the batch touches from the counts of their values."""
        touched = self._table("cell_values", VALUE_SCHEMA, [attempt]).select("cluster_id").distinct()
        values = self._table("cell_values", VALUE_SCHEMA, [*done, attempt]).join(touched, "cluster_id", "left_semi")
        counts = values.groupBy(*CELL, "kind", "value").agg(F.sum("n").alias("n")).where("n > 0")
        of = lambda kind, value: F.when(F.col("kind") == kind, value)
        score = F.col("value").try_cast("long")
        mode = lambda name: F.min(of(name, F.struct(-F.col("n"), F.col("value").alias("value"))))["value"]
        now = counts.groupBy(*CELL).agg(
            F.sum(of("cis", F.col("n"))).alias("total_violations"),
            F.sum(of("cis", F.col("n") * score)).alias("sum_h"),
            F.max(of("cis", score)).alias("max_h"),
            F.count(of("date", F.lit(1))).alias("n_days_active"),
            F.count(of("vehicle", F.lit(1))).alias("n_unique_vehicles"),
            *[F.coalesce(mode(name), F.lit(default)).alias(name) for name, default in Z.MODE_DEFAULTS.items()],
        )
        return self._table("cells", CELL_SCHEMA, done[-1:]).join(touched, "cluster_id", "left_anti").unionByName(now)

    def scored_rows(self) -> DataFrame:
        """The stored scored rows, without those taken back."""
        done = [c["attempt"] for c in self.commits()]
        if not done:
            return C.scored_rows(self.lines(), self.cfg)
        changes = self.spark.read.parquet(*[f"{self.path}/changes/attempt={a}" for a in done])
        return changes.where("sign > 0").join(changes.where("sign < 0").select("row_id"), "row_id", "left_anti").drop("sign")

    def _profiles(self, attempts: list[str]) -> DataFrame:
        return Z.published_stats(self._table("cells", CELL_SCHEMA, attempts[-1:]), self.cfg, more=list(Z.MODE_DEFAULTS))

    def cell_profiles(self) -> DataFrame:
        """Statistics and modal values of every cell, as the last batch left them."""
        return self._profiles([c["attempt"] for c in self.commits()])

    def hotspot_zones(self, before: int | None = None) -> DataFrame:
        """The stored ranked zone table; with ``before``, as it was before the batch that holds that row_id."""
        done = [c["attempt"] for c in self.commits() if before is None or c["last_row_id"] is None or c["last_row_id"] < before]
        if not done:
            return Z.tag_by_rank(Z.ranked_profiles(self._profiles([]), self.cfg)).select(*Z.HOTSPOT_COLUMNS)
        return self.spark.read.parquet(f"{self.path}/zones/attempt={done[-1]}")
