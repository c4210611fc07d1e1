import glob

import pytest
from pyspark.sql import functions as F

from larder.plans.marts import VERSION_DATES, clean_mart_rows, mart_version_history
from larder.sources.retention import RetainedVersions
from larder.sources.tables import DOCS, read_table
from larder.workspace import checkpoint_root, discard, run_folder, staged, temporary_tables


def folders(spark, job):
    return glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/larder/{job}/*")


def test_versions_stay_while_newest_or_open(spark):
    versions = RetainedVersions(spark, "numbers")
    write = lambda n: lambda path: spark.range(n).write.parquet(path)
    versions.add(write(1))
    first = spark.read.parquet(versions.open(1))
    with versions.reading(1):
        versions.add(write(2))
    assert versions.stored() == [1, 2] and first.count() == 1

    def fails(path):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        versions.add(fails)
    assert versions.stored() == [1, 2]
    versions.close(1)
    assert versions.stored() == [2]
    with pytest.raises(FileNotFoundError):
        versions.open(1)
    with pytest.raises(ValueError):
        versions.close(2)
    assert versions.add(write(3)) == 3 and versions.stored() == [3]


def test_temporary_tables_go_and_results_stay(spark):
    for n in range(3):
        with temporary_tables(spark):
            rows = staged(staged(spark.range(n + 5), "passing").where("id > 0"), "passing")
            path = f"{run_folder(spark, 'lasting')}/table"
            rows.write.parquet(path)
        assert folders(spark, "passing") == []
    assert len(folders(spark, "lasting")) == 3 and spark.read.parquet(path).count() == 6
    assert staged(spark.range(2), "kept").count() == 2 and len(folders(spark, "kept")) == 1


def test_only_folders_of_this_run_are_deleted(spark, scratch):
    for folder in (scratch, checkpoint_root(spark), f"{run_folder(spark, 'mine')}/../other"):
        with pytest.raises(ValueError):
            discard(spark, folder)


def test_marts_of_a_growing_collection(spark, small_dir):
    found = {(r.moment, r.version): r for r in mart_version_history(spark, small_dir).collect()}
    assert sorted(found) == [(1, 1), (2, 1), (2, 2), (3, 1), (3, 3), (4, 3)]
    assert found[1, 1][2:] == found[3, 1][2:] and found[3, 3][2:] == found[4, 3][2:]
    mart = clean_mart_rows(spark, small_dir)
    assert found[4, 3].products == mart.count()
    assert found[4, 3].energy_total == pytest.approx(mart.agg(F.sum("energy_100g")).first()[0])
    early = read_table(spark, small_dir, DOCS).where(F.col("imported_at") < F.lit(VERSION_DATES[0]))
    assert found[1, 1].products == mart.join(early, "_id").count()
    assert folders(spark, "mart_version") == []
