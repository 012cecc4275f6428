"""Readers and writers: CSV exports, JSON records and documents."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from curbwise.operators import cleaning as C
from curbwise.plans.inputs import violations_path
from curbwise.sources.violations import read_violations, read_violations_csv
from curbwise.sources.writers import write_document, write_records


def test_csv_export_reads_like_parquet(spark, odd_dir):
    raw = read_violations(spark, violations_path(odd_dir))
    out = tempfile.mkdtemp(prefix="curbwise-csv-") + "/export"
    # Columns in another order, quotes escaped by doubling, text nulls as empty fields.
    cols = list(reversed(raw.columns))
    (
        raw.select(*cols)
        .write.option("header", True)
        .option("escape", '"')
        .option("quoteAll", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(out)
    )
    back = read_violations_csv(spark, out)
    a = sorted(map(tuple, C.score_violations(C.ingest_violations(raw)).collect()))
    b = sorted(map(tuple, C.score_violations(C.ingest_violations(back)).collect()))
    assert a == b


def test_csv_null_tokens_and_embedded_quotes(spark):
    path = tempfile.mkdtemp(prefix="curbwise-csv-") + "/in.csv"
    # A made-up two-line export.
    with open(path, "w") as f:
        f.write("violation_type,row_id,latitude,longitude,created_datetime,description\n")
        f.write('"[""NO PARKING"", ""WRONG PARKING""]",1,12.95,77.55,2026-01-05 08:00:00+00:00,"line one\nline two"\n')
        f.write("NULL,2,N/A,77.55,nan,\n")
    rows = {r.row_id: r for r in read_violations_csv(spark, path).collect()}
    assert rows[1].violation_type == '["NO PARKING", "WRONG PARKING"]'
    assert rows[1].description == "line one\nline two"
    assert rows[2].violation_type is None and rows[2].latitude is None and rows[2].created_datetime is None


def test_records_keep_nulls(spark):
    out = tempfile.mkdtemp(prefix="curbwise-json-") + "/r"
    df = spark.createDataFrame([("a", None), ("b", 1.5)], "k string, v double")
    back = write_records(df, out)
    assert sorted(map(tuple, back.collect())) == [("a", None), ("b", 1.5)]
    text = "".join(open(os.path.join(out, f)).read() for f in os.listdir(out) if f.endswith(".json"))
    assert '"v":null' in text


def test_document_is_one_json_object(spark):
    out = tempfile.mkdtemp(prefix="curbwise-json-") + "/d"
    df = spark.createDataFrame([(1, [1.0, None])], "n int, xs array<double>").withColumn("s", F.lit(None).cast("string"))
    write_document(df, out)
    files = [f for f in os.listdir(out) if f.endswith(".json")]
    assert len(files) == 1
    doc = json.loads(open(os.path.join(out, files[0])).read())
    assert doc == {"n": 1, "xs": [1.0, None], "s": None}


def test_csv_without_row_id_numbers_lines_in_export_order(spark):
    base = tempfile.mkdtemp(prefix="curbwise-csv-")
    # Made-up exports: two files of different sizes, read as one folder.
    with open(f"{base}/a_first.csv", "w") as f:
        f.write("vehicle_number,latitude\n")
        for i in range(5):
            f.write(f"A{i},12.9\n")
    with open(f"{base}/b_second.csv", "w") as f:
        f.write("vehicle_number,latitude\n")
        for i in range(40):
            f.write(f"B{i},12.9\n")
    rows = sorted((r.row_id, r.vehicle_number) for r in read_violations_csv(spark, base).collect())
    assert [r for r, _ in rows] == list(range(45))
    assert [v for _, v in rows] == [f"A{i}" for i in range(5)] + [f"B{i}" for i in range(40)]
