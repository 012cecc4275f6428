"""The drivable road graph: nodes with positions and directed edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ROAD_NODES_SCHEMA = T.StructType(
    [
        T.StructField("node_id", T.LongType(), False),
        T.StructField("lat", T.DoubleType(), False),
        T.StructField("lon", T.DoubleType(), False),
    ]
)

ROAD_EDGES_SCHEMA = T.StructType(
    [
        T.StructField("edge_id", T.LongType(), False),
        T.StructField("src", T.LongType(), False),
        T.StructField("dst", T.LongType(), False),
        T.StructField("oneway", T.BooleanType(), True),
        T.StructField("length_m", T.DoubleType(), True),
        T.StructField("road_class", T.StringType(), True),
        T.StructField("road_name", T.StringType(), True),
    ]
)


def read_road_nodes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ROAD_NODES_SCHEMA).parquet(path)


def read_road_edges(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ROAD_EDGES_SCHEMA).parquet(path)
