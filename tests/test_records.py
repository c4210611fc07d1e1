"""JSON records and TSV text written and read back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.plans import mart_jobs
from larder.plans.marts import clean_mart
from larder.plans.predictions import checked_posts
from larder.sources.records import parse_json_column, read_json_records, write_json_lines
from larder.sources.tsv import infer_tsv, read_tsv, write_tsv


def test_mart_json_round_trip(spark, small_dir):
    mart = clean_mart(spark, small_dir).repaired
    out = mart_jobs.mart_to_json(spark, small_dir)
    parsed = parse_json_column(out, "json", mart.schema.simpleString()[len("struct<"):-1].replace(":", " "))
    back = parsed.select("json.*")
    assert back.columns == mart.columns
    assert back.exceptAll(mart).count() == 0 and mart.exceptAll(back).count() == 0


def test_prediction_records_decode(spark, small_dir):
    out = mart_jobs.predictions_to_json(spark, small_dir)
    posts = out.groupBy().agg(F.concat(F.lit("["), F.concat_ws(",", F.collect_list("json")), F.lit("]")).alias("body"))
    posts = posts.select(F.lit(1).cast("long").alias("post_id"), F.lit(0).alias("slice_index"),
                         F.current_timestamp().alias("received_at"), "body")
    verdict = checked_posts(posts).first()
    assert verdict["reason"] is None and verdict["records"] == out.count()


def test_json_records_keep_schema(spark, scratch):
    rows = spark.createDataFrame([("a", 1.5, None), ("b", float("nan"), 2)], "_id STRING, x DOUBLE, y INT")
    back = write_json_lines(spark, rows, scratch)
    assert back.count() == 2
    typed = read_json_records(spark, f"{scratch}/records", "_id STRING, x DOUBLE, y INT")
    got = {r["_id"]: (r["x"], r["y"]) for r in typed.collect()}
    assert got["a"] == (1.5, None) and got["b"][1] == 2


def test_tsv_round_trip_with_ragged_rows(spark, scratch):
    # Made-up rows: a leading-zero code, a tab inside a value, nulls, a timestamp.
    schema = StructType.fromDDL("code STRING, name STRING, n INT, t TIMESTAMP, v DOUBLE")
    rows = [("0012", "a\tb", 1, dt.datetime(2020, 1, 2, 3, 4, 5), 1.5), ("007", None, None, None, None)]
    df = spark.createDataFrame(rows, schema)
    write_tsv(df, f"{scratch}/t")
    back = {r["code"]: r for r in read_tsv(spark, f"{scratch}/t", schema).collect()}
    assert back["0012"]["name"] == "a b" and back["0012"]["t"] == dt.datetime(2020, 1, 2, 3, 4, 5)
    assert back["007"]["n"] is None and back["007"]["v"] is None
    # Short and long lines, written by hand.
    with open(f"{scratch}/ragged.tsv", "w") as f:
        f.write("code\tname\tn\tt\tv\n0012\tx\t3\n0099\ty\t4\t2020-01-01 00:00:00.000000\t2.5\textra\n")
    ragged = {r["code"]: r for r in read_tsv(spark, f"{scratch}/ragged.tsv", schema).collect()}
    assert ragged["0012"]["n"] == 3 and ragged["0012"]["v"] is None
    assert ragged["0099"]["v"] == 2.5
    assert dict(infer_tsv(spark, f"{scratch}/ragged.tsv").dtypes)["code"] == "int"
