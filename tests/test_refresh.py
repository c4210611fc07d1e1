import json

import pytest

from larder.functions.codes import trimmed_code
from larder.plans import models
from larder.plans.marts import mart_from_collection
from larder.plans.refresh import newer_versions, refresh_catalogue
from larder.sources.tables import EXPORT, read_table
from larder.sources.tsv import parse_tsv_lines
from pyspark.sql import functions as F


def versions(rows):
    """Per trimmed code the greatest (time, revision, name), null lowest."""
    found = {}
    for r in rows.select(trimmed_code(F.col("code")).alias("c"), "last_modified_datetime", "rev", "product_name").collect():
        if r.c:
            key = tuple((v is not None, v.encode() if isinstance(v, str) else v) for v in r[1:])
            key = tuple(k if k[0] else (False,) for k in key)
            found[r.c] = max(found.get(r.c, ()), key)
    return found


def test_delivery_replaces_outdated_products(spark, small_dir, scratch):
    export = read_table(spark, small_dir, EXPORT)
    delivery = parse_tsv_lines(read_table(spark, small_dir, "export_lines").select("value"), export.schema).select("row.*")
    old, new = versions(export), versions(delivery)
    found = {r.code: r for r in refresh_catalogue(spark, small_dir, scratch).collect()}
    expected = {c: "new" if c not in old else "updated" if new.get(c, ()) > old[c] else "unchanged" for c in old | new}
    assert {c: r.change for c, r in found.items()} == expected
    assert set(expected.values()) == {"new", "updated", "unchanged"}
    for code, r in found.items():
        assert (r.last_modified_datetime,) == max(old.get(code, ()), new.get(code, ()))[0][1:]
        assert r.change != "unchanged" or r.cluster == r.cluster_before
        assert r.change != "new" or r.cluster_before is None
    assert models.saved_medians(spark, f"{scratch}/model")
    again = refresh_catalogue(spark, small_dir, scratch).collect()
    assert {r.code: ("unchanged", r.cluster, r.cluster) for r in found.values()} == {r.code: (r.change, r.cluster_before, r.cluster) for r in again}


def test_of_equal_versions_the_catalogues_stays(spark):
    schema = "code string, last_modified_datetime timestamp_ntz, rev int, product_name string, x int"
    held = spark.createDataFrame([("a", None, 1, "p", 1), ("b", None, 1, None, 1), ("c", None, None, "p", 1)], schema)
    brought = spark.createDataFrame([(" a", None, 1, "p", 2), ("b", None, 1, "", 2), ("c", None, 0, None, 2), ("d", None, None, None, 2), (" ", None, 9, "p", 2)], schema)
    assert {(r.code, r.change) for r in newer_versions(held, brought).collect()} == {("b", "updated"), ("c", "updated"), ("d", "new")}


# Documents made up for the test: numbers, number text, other text, and fields that few have.
DOCS = [
    {"_id": "a", "x_100g": 5, "y_100g": " 2.5 "},
    {"_id": "b", "x_100g": "n/a", "y_100g": 2000, "other": {"x_100g": 1}},
    {"_id": "c", "x_100g": [1], "y_100g": None},
    {"_id": "d", "x_100g": True, "z_100g": 1e3},
]


@pytest.mark.parametrize("fmt", ["json", "parquet"])
def test_mart_of_a_collection(spark, scratch, fmt):
    lines = spark.createDataFrame([(json.dumps(d),) for d in DOCS], "value string")
    lines.write.text(f"{scratch}/json")
    fields = ["x_100g", "y_100g", "z_100g", "nobody_100g"]
    if fmt == "parquet":
        spark.read.schema("_id string, x_100g string, y_100g string, z_100g double").json(f"{scratch}/json").write.parquet(f"{scratch}/parquet")
    found = mart_from_collection(spark, fields, fmt, f"{scratch}/{fmt}", {"pathGlobFilter": "part*"}).collect()
    assert {r._id: r.nutrients for r in found} == {"a": [5.0, 2.5, 0.0, 0.0], "b": [0.0, 2.5, 0.0, 0.0], "d": [0.0, 0.0, 1000.0, 0.0]}
