import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from sediment.sources.store import TARGET_FILE_BYTES, advisory_size, append_new, overwrite_partitions, write_sized

SCHEMA = "id bigint, v string, ingest_date date"
D1, D2, D3 = dt.date(2024, 2, 1), dt.date(2024, 2, 2), dt.date(2024, 2, 3)


def fresh():
    return tempfile.mkdtemp(prefix="sediment-test-")


def table(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).select("id", "v", "ingest_date").collect())


def test_overwrite_replaces_only_written_partitions(spark):
    path = fresh() + "/t"
    rows = [(1, "a", D1), (2, "b", D2), (3, "c", D3)]
    df = spark.createDataFrame(rows, SCHEMA)
    overwrite_partitions(df, path)
    overwrite_partitions(df.where(F.col("ingest_date") == D2), path, touched=[D2])
    assert table(spark, path) == sorted(rows)  # rerun of a date changes nothing
    overwrite_partitions(spark.createDataFrame([(9, "z", D2)], SCHEMA), path, touched=[D2])
    assert table(spark, path) == sorted([(1, "a", D1), (9, "z", D2), (3, "c", D3)])


def test_an_emptied_partition_is_cleared(spark):
    path = fresh() + "/t"
    overwrite_partitions(spark.createDataFrame([(1, "a", D1), (2, "b", D2)], SCHEMA), path)
    overwrite_partitions(spark.createDataFrame([], SCHEMA), path, touched=["2024-02-02"])
    assert table(spark, path) == [(1, "a", D1)]


def test_append_new_is_keyed(spark):
    path = fresh() + "/log"
    batch = spark.createDataFrame([("b1", "LANDED"), ("b2", "LANDED")], "batch_id string, stage string")
    append_new(batch, path, ["batch_id", "stage"])
    append_new(batch, path, ["batch_id", "stage"])
    append_new(spark.createDataFrame([("b1", "VALIDATED")], "batch_id string, stage string"), path,
               ["batch_id", "stage"])
    assert spark.read.parquet(path).count() == 3


def test_write_sized_reports_files(spark):
    path = fresh() + "/sized"
    df = spark.range(5000).select(F.col("id"), F.lit("x").alias("v"),
                                  F.when(F.col("id") % 2 == 0, F.lit(D1)).otherwise(F.lit(D2)).alias("ingest_date"))
    report = {r.ingest_date: (r.files, r.rows) for r in write_sized(df, path, ["ingest_date"]).collect()}
    assert report == {D1: (1, 2500), D2: (1, 2500)}
    assert not any(n.startswith("part-") for n in os.listdir(path))


def test_rows_of_a_sized_write_are_computed_in_many_tasks(spark):
    with advisory_size(spark, TARGET_FILE_BYTES):
        counted = spark.range(3_000_000).groupBy(F.xxhash64("id").alias("key")).count()
        assert counted.rdd.getNumPartitions() > 1


def test_overlapping_writes_leave_the_session_as_it_was(spark):
    names = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.parallelismFirst"]
    before = [spark.conf.get(k) for k in names]
    first, second = advisory_size(spark, TARGET_FILE_BYTES), advisory_size(spark, TARGET_FILE_BYTES)
    first.__enter__()
    second.__enter__()
    first.__exit__(None, None, None)
    second.__exit__(None, None, None)
    assert [spark.conf.get(k) for k in names] == before
