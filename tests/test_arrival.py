import datetime as dt

from sediment.operators.arrival import (
    apply_quarantine,
    arrival_verdicts,
    gate_results,
    latest_manifests,
    quarantine_plan,
    skip_processed,
)
from sediment.operators.registry import EVENT_SCHEMA

MANIFEST = (
    "batch_id string, entity string, source string, ingest_date date, prefix string, row_count bigint, "
    "file_count int, files array<struct<key:string,bytes:bigint,checksum:string,rows:bigint>>, "
    "watermark_used string, ceiling_used string, load_type string, arrived_at timestamp, "
    "schema array<struct<name:string,type:string>>, bytes_extra bigint"
)
LISTING = "file_key string, size_bytes bigint, md5 string, last_modified timestamp"
D = dt.date(2024, 2, 2)
T = dt.datetime(2024, 2, 2, 2, 30)
EMPTY_MD5 = "d41d8cd98f00b204e9800998ecf8427e"


def manifest(batch, rows, files, arrived=T):
    prefix = f"s3://bucket/raw/mysql/orders/ingest_date=2024-02-02/batch_id={batch}/"
    keys = [(f"raw/mysql/orders/ingest_date=2024-02-02/batch_id={batch}/{n}", b, c, r) for n, b, c, r in files]
    return (batch, "orders", "mysql", D, prefix, rows, len(files), keys, None, None, "incremental", arrived, [], None)


def obj(batch, name, size, md5):
    return (f"raw/mysql/orders/ingest_date=2024-02-02/batch_id={batch}/{name}", size, md5, T)


def setup(spark):
    manifests = spark.createDataFrame([
        manifest("ok", 3, [("p0.csv", 10, "aa", 2), ("p1.csv", 0, EMPTY_MD5, 0)]),
        manifest("ok", 3, [("p0.csv", 10, "aa", 2), ("p1.csv", 0, EMPTY_MD5, 0)]),  # delivered twice
        manifest("zero", 0, [("p0.csv", 0, EMPTY_MD5, 0)]),
        manifest("miss", 2, [("p0.csv", 10, "aa", 1), ("p1.csv", 10, "bb", 1)]),
        manifest("size", 2, [("p0.csv", 10, "aa", 1), ("p1.csv", 10, "bb", 1)]),
        manifest("sum", 2, [("p0.csv", 10, "AA", 1), ("p1.csv", 9, "bb", 1)]),
        manifest("late", 1, [("p0.csv", 99, "zz", 1)], T),
        manifest("late", 1, [("p0.csv", 10, "aa", 1)], T + dt.timedelta(hours=1)),  # latest copy counts
    ], MANIFEST)
    listing = spark.createDataFrame([
        obj("ok", "p0.csv", 10, "aa"), obj("ok", "p1.csv", 0, EMPTY_MD5), obj("ok", "p2.csv.tmp", 5, "cc"),
        obj("zero", "p0.csv", 0, EMPTY_MD5),
        obj("miss", "p0.csv", 10, "aa"), obj("miss", "P1.csv", 10, "bb"),
        obj("size", "p0.csv", 10, "aa"), obj("size", "p1.csv", 8, "bb"),
        obj("sum", "p0.csv", 10, "aa"), obj("sum", "p1.csv", 8, "bb"),
        obj("late", "p0.csv", 10, "aa"),
    ], LISTING)
    return manifests, listing


def test_first_failure_wins_in_file_order(spark):
    manifests, listing = setup(spark)
    got = {r.batch_id: (r.ok, r.reason) for r in arrival_verdicts(manifests, listing).collect()}
    prefix = "raw/mysql/orders/ingest_date=2024-02-02/batch_id="
    assert got == {
        "ok": (True, "ok"),
        "zero": (False, "row_count is zero"),
        "miss": (False, f"missing file {prefix}miss/p1.csv"),
        "size": (False, f"size mismatch on {prefix}size/p1.csv"),
        "sum": (False, f"checksum mismatch on {prefix}sum/p0.csv"),
        "late": (True, "ok"),
    }


def test_latest_manifest_per_batch(spark):
    manifests, _ = setup(spark)
    assert latest_manifests(manifests).count() == 6


def test_skip_and_quarantine(spark):
    manifests, listing = setup(spark)
    events = spark.createDataFrame([
        ("size", "orders", "VALIDATED", 1, {}, T), ("zero", "orders", "LANDED", 0, {}, T),
        ("sum", "orders", "validated", None, {}, T),
    ], EVENT_SCHEMA)
    todo = {r.batch_id for r in skip_processed(manifests, events).collect()}
    assert todo == {"ok", "zero", "miss", "sum", "late"}
    results = gate_results(manifests, listing, events)
    by_batch = {r.batch_id: r for r in results.collect()}
    assert by_batch["size"].skipped and by_batch["size"].ok is None
    plan = quarantine_plan(results, manifests, listing).collect()
    moved = sorted((r.batch_id, r.quarantine_key) for r in plan)
    assert moved == [
        ("miss", "quarantine/orders/miss/P1.csv"), ("miss", "quarantine/orders/miss/p0.csv"),
        ("sum", "quarantine/orders/sum/p0.csv"), ("sum", "quarantine/orders/sum/p1.csv"),
        ("zero", "quarantine/orders/zero/p0.csv"),
    ]
    after = {r.file_key for r in apply_quarantine(listing, quarantine_plan(results, manifests, listing)).collect()}
    assert "quarantine/orders/zero/p0.csv" in after and len(after) == listing.count()


def test_stray_objects_are_unlisted_files_under_a_batch_folder(spark):
    from sediment.operators.arrival import stray_objects

    manifests, listing = setup(spark)
    got = sorted((r.batch_id, r.file_key.rsplit("/", 1)[-1]) for r in stray_objects(manifests, listing).collect())
    # 'miss' has P1.csv where the manifest lists p1.csv: stored but not listed.
    assert got == [("miss", "P1.csv"), ("ok", "p2.csv.tmp")]
