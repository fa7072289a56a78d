import datetime as dt
import hashlib
import os
import tempfile
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from sediment.contracts import CONTRACTS, PRODUCTS, StorageSettings
from sediment.sources.bronze import build_manifests, by_part, entity_folder, land, land_entities, part_sizing, read_delivery, scan_delimited

SCHEMA = ("product_id bigint, product_category_id bigint, product_name string, product_description string, "
          "product_price string, product_image string, ingest_date date, batch_id string")
D = dt.date(2024, 2, 2)
ROWS = [
    (1, 2, 'Trail "Pro" Shoe', "", "59.98", "img", D, "0123456789"),
    (2, 2, "Tent, 2-person", "multi\nline description", "0.0", "", D, "0123456789"),
    (3, 99, "Café Chair ", "  lead", "n/a", "NA", D, "0123456789"),
    (None, 3, "", "", "", "", D, "0123456789"),
    (3, 99, "Café Chair ", "  lead", "n/a", "NA", D, "0123456789"),
    (5, 4, "Kayak", "", "120", "k", dt.date(2024, 2, 9), "abcdef"),
]


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_landing_round_trips_text_and_manifest_matches_files(spark):
    root = tempfile.mkdtemp(prefix="sediment-bronze-")
    extract = spark.createDataFrame(ROWS, SCHEMA)
    manifests = land_entities(spark, {"products": extract}, root, arrived_at=dt.datetime(2024, 2, 2, 2, 30))
    back = scan_delimited(spark, entity_folder(root, "products"), PRODUCTS)
    expect = extract.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in PRODUCTS.column_names],
                            "ingest_date", "batch_id")
    assert back.exceptAll(expect).count() == 0 and expect.exceptAll(back).count() == 0
    assert {r.batch_id for r in back.collect()} == {"0123456789", "abcdef"}  # digits stay text
    rows = {r.batch_id: r for r in manifests.collect()}
    assert rows["0123456789"].row_count == 5 and rows["abcdef"].row_count == 1
    for m in rows.values():
        assert [f.key for f in m.files] == sorted(f.key for f in m.files)
        for f in m.files:
            data = open(os.path.join(root, f.key), "rb").read()
            assert len(data) == f.bytes and hashlib.md5(data).hexdigest() == f.checksum
        assert [s.name for s in m.schema] == PRODUCTS.column_names
        assert [s.type for s in m.schema][4] == "float"


def test_landing_again_replaces_the_batch_folder(spark):
    root = tempfile.mkdtemp(prefix="sediment-bronze-")
    extract = spark.createDataFrame(ROWS, SCHEMA)
    first = {r.batch_id: (r.row_count, r.file_count) for r in land_entities(spark, {"products": extract}, root).collect()}
    second = {r.batch_id: (r.row_count, r.file_count) for r in land_entities(spark, {"products": extract}, root).collect()}
    assert first == second
    folder = os.path.join(local(entity_folder(root, "products")), "ingest_date=2024-02-02", "batch_id=0123456789")
    parts = [n for n in os.listdir(folder) if n.endswith(".csv")]
    assert len(parts) == first["0123456789"][1]
    assert scan_delimited(spark, entity_folder(root, "products"), PRODUCTS).count() == len(ROWS)


def test_a_later_landing_leaves_earlier_manifests_alone(spark):
    root = tempfile.mkdtemp(prefix="sediment-bronze-")
    extract = spark.createDataFrame(ROWS, SCHEMA)
    land_one = lambda batch, hour: land_entities(
        spark, {"products": extract.where(F.col("batch_id") == batch)}, root, arrived_at=dt.datetime(2024, 2, 2, hour))
    first = land_one("0123456789", 1).collect()
    both = {r.batch_id: r for r in land_one("abcdef", 2).collect()}
    assert len(both) == 2 and [both["0123456789"]] == first
    assert {r.batch_id for r in land_one("no such batch", 3).collect()} == set(both)


def test_each_batch_keeps_its_own_part_size(spark):
    root = tempfile.mkdtemp(prefix="sediment-bronze-")
    rows = [(i, 1, "n" * (400 if batch == "wide" else 4), "", "1", "", D, batch) for batch in ("wide", "thin") for i in range(400)]
    extract = spark.createDataFrame(rows, SCHEMA)
    settings = StorageSettings(bronze_part_bytes=8_000, bronze_min_rows=1, bronze_max_rows=300)
    planned = {r.batch_id: r for r in part_sizing(extract, PRODUCTS, settings).collect()}
    land(extract, PRODUCTS, root, settings=settings)
    files = build_manifests(spark, root, PRODUCTS, extract).collect()
    for m in files:
        assert m.file_count == planned[m.batch_id].parts and m.row_count == 400
        assert max(f.rows for f in m.files) <= 2 * planned[m.batch_id].rows_per_file
    assert planned["wide"].parts > 10 * planned["thin"].parts


def test_part_sizing_clamps(spark):
    extract = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.batch_id: r for r in part_sizing(extract, PRODUCTS).collect()}
    assert got["0123456789"].sample_rows == 5 and got["0123456789"].rows_per_file == 500_000
    assert got["abcdef"].parts == 1


def test_missing_location_is_an_error(spark):
    import pytest
    from pyspark.errors import AnalysisException

    with pytest.raises(AnalysisException):
        scan_delimited(spark, "/nonexistent/landing/products", PRODUCTS).count()


def test_line_text_equals_the_writer(spark):
    from sediment.sources.bronze import CSV_OPTIONS, csv_line

    # Made-up awkward values: delimiters, quotes, line breaks, spaces, non-ASCII.
    values = ['plain', 'a,b', 'say "hi"', '"', 'x\ny', 'cr\rlf', ' lead', 'trail ', '', None, 'ünï', "it's", ',', '""']
    df = spark.createDataFrame([(v, w) for v in values for w in ("k", None)], "a string, b string")
    cmp = df.select(csv_line(["a", "b"]).alias("mine"),
                    F.to_csv(F.struct("a", "b"), CSV_OPTIONS).alias("writer"))
    assert cmp.where("mine <> writer").count() == 0


def test_a_delivery_is_read_in_its_own_format(spark, tmp_path):
    # Made-up partner file: another delimiter and encoding, quoted delimiters and quotes, outer blanks.
    folder = tmp_path / "ingest_date=2024-02-02" / "batch_id=0042"
    folder.mkdir(parents=True)
    text = '1|2|"Tent; ""2|3"" persons"| é, ü |59.98|"two\nlines"\n|2||||\n'
    (folder / "products.txt").write_bytes(text.encode("latin-1"))
    feed = replace(CONTRACTS["products"], delimiter="|", encoding="ISO-8859-1")
    found = [tuple(r) for r in read_delivery(spark, str(tmp_path), feed).orderBy("product_id").collect()]
    assert found == [("", "2", "", "", "", "", D, "0042"), ("1", "2", 'Tent; "2|3" persons', " é, ü ", "59.98", "two\nlines", D, "0042")]
    with pytest.raises(AnalysisException):
        read_delivery(spark, str(tmp_path / "missing"), feed)


def test_records_are_counted_without_a_test_of_the_file_name_for_each(spark):
    root = tempfile.mkdtemp(prefix="sediment-bronze-")
    extract = spark.createDataFrame(ROWS, SCHEMA)
    land(extract, PRODUCTS, root)
    folder = f"{local(entity_folder(root, 'products'))}/ingest_date={D}/batch_id=0123456789"
    for name in ("_unfinished.csv", ".hidden.csv"):
        with open(f"{folder}/{name}", "w") as out:
            out.write("1,2\n")
    manifests = build_manifests(spark, root, PRODUCTS, extract.select("batch_id", "ingest_date"))
    assert "RLIKE" not in manifests._jdf.queryExecution().optimizedPlan().toString()
    assert {r.batch_id: r.row_count for r in manifests.collect()} == {"0123456789": 5, "abcdef": 1}


def test_rows_are_shuffled_once_to_their_parts(spark):
    extract = spark.createDataFrame(ROWS, SCHEMA)
    plan = [{"batch_id": "0123456789", "parts": 3}, {"batch_id": "abcdef", "parts": 1}]
    spread = by_part(extract, plan, PRODUCTS.column_names)
    assert spread._jdf.queryExecution().executedPlan().toString().count(" Exchange ") == 1
    placed = {(r.part, r.batch_id) for r in spread.select(F.spark_partition_id().alias("part"), "batch_id").collect()}
    assert spread.count() == len(ROWS) and len({part for part, _ in placed}) == len(placed)
