"""The landed lines of an incremental ingest, batch by batch.

Every run of a batch (an attempt) writes a folder of its own, and counts once
its commit marker, which names the attempt, is written. So nothing is ever
overwritten or deleted, a replay changes nothing, and what an attempt left
before it failed is never read. A batch only looks at its own marker: its work
doesn't depend on how many came before it.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbwise.config import DEFAULT, CityConfig
from curbwise.operators import cleaning as C

LINE_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("created_ts", T.TimestampType()),
        T.StructField("vehicle_number", T.StringType()),
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("violation_type", T.StringType()),
        T.StructField("validation_status", T.StringType()),
        T.StructField("police_station", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("junction_name", T.StringType()),
        T.StructField("batch", T.LongType()),
    ]
)


class LandedLines:
    """Typed, dated violation lines under one folder, with the scored rows they amount to."""

    def __init__(self, spark: SparkSession, path: str, cfg: CityConfig = DEFAULT):
        self.spark = spark
        self.path = path
        self.cfg = cfg

    def _marker(self, batch: int):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/commits/{batch:012d}.json")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def committed(self, batch: int) -> bool:
        fs, path = self._marker(batch)
        return fs.exists(path)

    def add(self, raw: DataFrame, batch: int) -> bool:
        """Lands a batch of raw lines; False if that batch was committed before."""
        if self.committed(batch):
            return False
        attempt = f"{batch:012d}-{uuid.uuid4().hex[:12]}"
        lines = C.ingest_violations(raw).where("created_ts IS NOT NULL").withColumn("batch", F.lit(batch).cast("long"))
        lines.select(*LINE_SCHEMA.names).write.parquet(f"{self.path}/lines/attempt={attempt}")
        self._derive(attempt)
        self._commit(batch, attempt)
        return True

    def _derive(self, attempt: str) -> None:
        """What else is written for a batch before it counts: nothing here."""

    def _attempt_lines(self, attempt: str) -> DataFrame:
        return self.spark.read.schema(LINE_SCHEMA).parquet(f"{self.path}/lines/attempt={attempt}")

    def _note(self, batch: int, attempt: str) -> str:
        """What the marker of a batch says."""
        return json.dumps({"attempt": attempt})

    def _commit(self, batch: int, attempt: str) -> None:
        """Writes the marker under another name first, so that it appears whole or not at all."""
        fs, path = self._marker(batch)
        part = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/parts/{attempt}")
        out = fs.create(part, False)
        out.write(bytearray(self._note(batch, attempt).encode()))
        out.close()
        fs.mkdirs(path.getParent())
        if not fs.rename(part, path):
            raise RuntimeError(f"batch {batch} was committed by another run meanwhile")

    def lines(self) -> DataFrame:
        """The lines of all committed batches."""
        fs, path = self._marker(0)
        if not fs.exists(path.getParent()) or not fs.listStatus(path.getParent()):
            return self.spark.createDataFrame([], LINE_SCHEMA)
        attempts = self.spark.read.schema("attempt string").json(f"{self.path}/commits")
        landed = self.spark.read.schema(T.StructType([*LINE_SCHEMA, T.StructField("attempt", T.StringType())])).parquet(f"{self.path}/lines")
        return landed.join(attempts, "attempt", "left_semi").drop("attempt")

    def scored_rows(self, upsert: bool = False) -> DataFrame:
        """The scored rows of all lines so far, whatever order they arrived in.

        With ``upsert``, a row_id that came in several batches counts as its
        latest batch has it.
        """
        lines = self.lines()
        if upsert:
            rest = [c for c in LINE_SCHEMA.names if c not in ("row_id", "batch")]
            latest = lines.groupBy("row_id").agg(F.max(F.struct("batch", *rest)).alias("line"))
            lines = latest.select("row_id", *[f"line.{c}" for c in rest])
        return C.scored_rows(lines, self.cfg)
