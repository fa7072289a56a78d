"""Bronze: landing extracts as headerless CSV batches with manifests, and
reading them back.

Layout: ``{root}/raw/{source}/{entity}/ingest_date=YYYY-MM-DD/batch_id=ID/``
holds a batch's CSV parts; manifests live apart in ``{root}/manifests`` so no
data reader ever mistakes one for a part. A manifest is built from the files
actually written (size, MD5 and record count of each), after the data.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sediment.contracts import CONTRACTS, EntityContract, StorageSettings
from sediment.sources import store
from sediment.sources.tables import ROW_UID

SETTINGS = StorageSettings()

# Headerless comma-delimited UTF-8; quote only fields that need it, double
# inner quotes, keep every space, write blank text and NULL as empty fields.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "encoding": "UTF-8",
    "lineSep": "\n",
}
# Reading back: records may span lines inside quotes.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "PERMISSIVE"}

MANIFEST_SCHEMA = (
    "batch_id string, entity string, source string, ingest_date date, prefix string, row_count bigint, file_count int, "
    "files array<struct<key: string, bytes: bigint, checksum: string, rows: bigint>>, load_type string, "
    "arrived_at timestamp, schema array<struct<name: string, type: string>>"
)


def entity_folder(root: str, entity: str, source: str = "mysql") -> str:
    return f"{root.rstrip('/')}/raw/{source}/{entity}"


def manifests_folder(root: str) -> str:
    return f"{root.rstrip('/')}/manifests"


def landed_columns(df: DataFrame, contract: EntityContract) -> list[str]:
    """Contract columns in order, then extra named columns the extract carries."""
    extras = [c for c in contract.known_extras if c in df.columns]
    return [*contract.column_names, *extras]


def csv_line(columns: list[str]) -> Column:
    """A row's CSV text exactly as the lander writes it (without the newline).

    Built from code-generated string functions: a field holding a comma, a
    quote or a line break is quoted with inner quotes doubled, every other
    field (spaces included) is written as is, NULL as an empty field. This
    is the writer's own rule for ``CSV_OPTIONS``; ``to_csv`` gives the same
    text but is evaluated row by row outside code generation.
    """
    special = '[,"\r\n]'
    values = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    fields = []
    for v in values:
        quoted = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
        fields.append(F.when(v.rlike(special), quoted).otherwise(v))
    # Few rows need quotes, so all fields are searched at once first.
    return F.when(F.concat(*values).rlike(special), F.concat_ws(",", *fields)).otherwise(F.concat_ws(",", *values))


def part_sizing(extract: DataFrame, contract: EntityContract, settings: StorageSettings = SETTINGS,
                columns: list[str] | None = None) -> DataFrame:
    """Rows per part for each batch, from the mean line width of a sample.

    The sample is a batch's first lines in ascending line text. The top-k
    filter over ``row_number`` is planned as a group limit that keeps at most
    k lines per batch in each task before the shuffle, so a huge batch never
    gathers in one task.
    """
    cols = columns or landed_columns(extract, contract)
    lines = extract.select("batch_id", csv_line(cols).alias("_line"))
    w = Window.partitionBy("batch_id").orderBy("_line")
    sample = lines.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= settings.bronze_sample_rows)
    widths = sample.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("int").alias("sample_rows"),
        F.avg(F.octet_length("_line") + 1).alias("mean_line_bytes"),
    )
    counts = extract.groupBy("batch_id").agg(F.count(F.lit(1)).alias("row_count"))
    per_file = F.floor(F.lit(settings.bronze_part_bytes) / F.greatest(F.col("mean_line_bytes"), F.lit(1.0)))
    clamped = F.least(F.greatest(per_file, F.lit(settings.bronze_min_rows)), F.lit(settings.bronze_max_rows))
    rows_per_file = F.when(F.col("row_count") > 0, clamped).otherwise(F.lit(settings.bronze_min_rows)).cast("int")
    return counts.join(widths, "batch_id", "left").select(
        "batch_id",
        F.lit(contract.name).alias("entity"),
        F.coalesce("sample_rows", F.lit(0)).alias("sample_rows"),
        F.col("mean_line_bytes").cast("double"),
        rows_per_file.alias("rows_per_file"),
        F.greatest(F.lit(1), F.ceil(F.col("row_count") / rows_per_file)).cast("int").alias("parts"),
    )


def extra_presence(extract: DataFrame, contract: EntityContract) -> DataFrame | None:
    """Per batch, whether it carries the entity's extra source columns (any value set)."""
    extras = [c for c in contract.known_extras if c in extract.columns]
    if not extras:
        return None
    held = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in extras])
    return extract.groupBy("batch_id").agg(F.max(held).alias("has_extra"))


def batch_folder(root: str, entity: str, ingest_date, batch_id: str, source: str = "mysql") -> str:
    return f"{entity_folder(root, entity, source)}/ingest_date={ingest_date}/batch_id={batch_id}"


def land_empty(spark: SparkSession, contract: EntityContract, root: str, batches: list, source: str = "mysql") -> None:
    """Replace the folder of each batch (batch_id, ingest_date) by one empty part."""
    nothing = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in contract.column_names)).coalesce(1)
    for b in batches:
        nothing.write.mode("overwrite").options(**CSV_OPTIONS).csv(batch_folder(root, contract.name, b.ingest_date, b.batch_id, source))


def land(extract: DataFrame, contract: EntityContract, root: str, source: str = "mysql",
         settings: StorageSettings = SETTINGS, batches: DataFrame | None = None) -> None:
    """Write every batch of an extract as CSV parts under its own folder.

    ``batches`` (batch_id, ingest_date) lists what is being landed; those without
    rows get one empty part, which replaces what an earlier landing left.

    Rows are spread over a batch's planned parts by a hash of their identity
    and written by (ingest_date, batch_id); a batch's folder is replaced as a
    whole, so landing it again leaves no stale parts. A part holds about the
    rows of its batch's own sizing, whatever other batches are landed with it. Batches without the source's extra
    columns are written with the contract columns only.
    """
    if batches is not None:
        empty = batches.select("batch_id", "ingest_date").distinct().join(extract.select("batch_id"), "batch_id", "left_anti")
        land_empty(extract.sparkSession, contract, root, empty.collect(), source)
    presence = extra_presence(extract, contract)
    if presence is None:
        _land_version(extract, contract.column_names, contract, root, source, settings)
        return
    tagged = extract.join(presence, "batch_id")
    _land_version(tagged.where(F.col("has_extra")), landed_columns(extract, contract), contract, root, source, settings)
    _land_version(tagged.where(~F.col("has_extra")), contract.column_names, contract, root, source, settings)


def by_part(extract: DataFrame, plan: list, cols: list[str]) -> DataFrame:
    """The rows of ``extract`` with each part of the ``plan`` (batch_id, parts) as a partition of its own.

    The plan holds a row per batch and goes to the rows, so that they are
    shuffled once and no batch gathers in one task.
    """
    starts = accumulate((r["parts"] for r in plan), initial=0)
    sizing = extract.sparkSession.createDataFrame([(r["batch_id"], r["parts"], n) for r, n in zip(plan, starts)], "batch_id string, parts int, first int")
    ident = F.col(ROW_UID) if ROW_UID in extract.columns else F.struct(*[F.col(c) for c in cols])
    part = F.col("first") + F.pmod(F.xxhash64(ident), F.col("parts")).cast("int")
    return extract.join(F.broadcast(sizing), "batch_id").repartitionById(sum(r["parts"] for r in plan), part)


def _land_version(extract: DataFrame, cols: list[str], contract: EntityContract, root: str, source: str,
                  settings: StorageSettings) -> None:
    # One row per batch: small, so it is fetched once and reused as a literal table.
    plan = part_sizing(extract, contract, settings, cols).select("batch_id", "rows_per_file", "parts").collect()
    if not plan:
        return
    cap = max(r["rows_per_file"] for r in plan)
    spread = by_part(extract, plan, cols)
    out = spread.select(*[F.col(c).cast("string").alias(c) for c in cols], "ingest_date", "batch_id")
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", int(cap))
        .options(**CSV_OPTIONS)
        .partitionBy("ingest_date", "batch_id")
        .csv(entity_folder(root, contract.name, source))
    )


def part_files(spark: SparkSession, folder: str | list[str]) -> DataFrame:
    """Every data part under landing folders: key, bytes and MD5 of its bytes.

    Names starting with '_' or '.' are not parts. A 0-byte part has the MD5 of
    no bytes. The reader leaves such names out: as a filter on the path, the rule would
    also reach what is joined to the parts, and be tested for each record there.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "[!_.]*.csv")
        .load(folder)
    )
    return files.select(
        F.col("path"),
        F.col("length").cast("bigint").alias("bytes"),
        F.md5(F.col("content")).alias("checksum"),
    )


def stored_parts(spark: SparkSession, root: str, contract: EntityContract, source: str = "mysql") -> DataFrame:
    """The entity's landed parts as the store lists them: file_key, size_bytes, md5."""
    return part_files(spark, entity_folder(root, contract.name, source)).select(
        _key_below(F.col("path"), root).alias("file_key"), F.col("bytes").alias("size_bytes"), F.col("checksum").alias("md5")
    )


def record_counts(spark: SparkSession, folder: str | list[str], n_columns: int) -> DataFrame:
    """CSV records per part file, and how many have the wrong field count.

    A record whose field count differs from ``n_columns`` is caught by the
    reader's corrupt-record column. Spark refuses a scan that needs only that
    column, so the check also reads the first parsed field.
    """
    schema = T.StructType(
        [T.StructField(f"c{i}", T.StringType()) for i in range(n_columns)]
        + [T.StructField("_corrupt", T.StringType())]
    )
    df = (
        spark.read.schema(schema)
        .options(**CSV_READ_OPTIONS)
        .option("columnNameOfCorruptRecord", "_corrupt")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .csv(folder)
    )
    # Always true, but it makes the scan need a parsed field as well.
    parsed = F.length(F.coalesce(F.col("c0"), F.lit(""))) >= 0
    return df.groupBy(F.col("_metadata.file_path").alias("path")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("_corrupt").isNotNull() & parsed).cast("bigint").alias("malformed_rows"),
    )


def build_manifests(spark: SparkSession, root: str, contract: EntityContract, landed: DataFrame,
                    schema_columns: DataFrame | None = None, source: str = "mysql", arrived_at=None) -> DataFrame | None:
    """Manifests of the ``landed`` batches (batch_id, ingest_date) of an entity,
    from the files written; None without any.

    Only the folders of their ingest dates are read. A batch without rows has
    no files in its manifest, since its empty part holds nothing to check.

    ``schema_columns`` (batch_id, has_extra) says which batches carry the
    entity's extra columns; the manifest schema lists them after the contract.
    """
    dates = [r[0] for r in landed.select("ingest_date").distinct().collect()]
    if not dates:
        return None
    folder = [f"{entity_folder(root, contract.name, source)}/ingest_date={d}" for d in dates]
    files = part_files(spark, folder)
    counts = record_counts(spark, folder, len(contract.columns) + len(contract.known_extras))
    parts = files.join(counts, "path", "left").select(
        F.regexp_extract("path", r"ingest_date=([0-9-]+)", 1).cast("date").alias("ingest_date"),
        F.regexp_extract("path", r"batch_id=([^/]+)", 1).alias("batch_id"),
        F.struct(
            _key_below(F.col("path"), root).alias("key"),
            F.col("bytes"),
            F.col("checksum"),
            F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"),
        ).alias("f"),
    )
    parts = parts.join(landed, ["batch_id", "ingest_date"], "left_semi")
    grouped = parts.groupBy("batch_id", "ingest_date").agg(F.sort_array(F.collect_list("f")).alias("files"))
    grouped = landed.select("batch_id", "ingest_date").distinct().join(grouped, ["batch_id", "ingest_date"], "left")
    grouped = grouped.withColumn("files", F.coalesce("files", F.array().cast(grouped.schema["files"].dataType)))
    base_schema = [F.struct(F.lit(c.name).alias("name"), F.lit(c.manifest_type).alias("type")) for c in contract.columns]
    extra_schema = [F.struct(F.lit(c).alias("name"), F.lit("string").alias("type")) for c in contract.known_extras]
    if schema_columns is not None and extra_schema:
        grouped = grouped.join(schema_columns, "batch_id", "left")
        schema = F.when(F.coalesce("has_extra", F.lit(False)), F.array(*base_schema, *extra_schema)).otherwise(
            F.array(*base_schema)
        )
    else:
        schema = F.array(*base_schema)
    prefix_root = root.rstrip("/") + "/"
    return grouped.select(
        "batch_id",
        F.lit(contract.name).alias("entity"),
        F.lit(source).alias("source"),
        "ingest_date",
        F.concat(
            F.lit(prefix_root + f"raw/{source}/{contract.name}/ingest_date="),
            F.col("ingest_date").cast("string"),
            F.lit("/batch_id="),
            F.col("batch_id"),
            F.lit("/"),
        ).alias("prefix"),
        F.aggregate("files", F.lit(0).cast("bigint"), lambda a, f: a + f["rows"]).alias("row_count"),
        F.size("files").alias("file_count"),
        "files",
        F.lit(contract.load_type).alias("load_type"),
        (F.lit(arrived_at).cast("timestamp") if arrived_at is not None else F.current_timestamp()).alias("arrived_at"),
        schema.alias("schema"),
    )


def _key_below(path: Column, root: str) -> Column:
    """Path of a file below the store root, whatever scheme the listing reports."""
    marker = "/raw/"
    return F.concat(F.lit("raw/"), F.substring_index(path, marker, -1))


def land_entities(spark: SparkSession, extracts: dict[str, DataFrame], root: str, source: str = "mysql",
                  arrived_at=None, parallel: int = 4, batches: DataFrame | None = None) -> DataFrame:
    """Land several entities' extracts, then write their manifests after the data.

    ``batches`` (batch_id, entity, ingest_date) lists the batches being landed,
    those without rows too; by default they are those of the extracts.

    Returns all manifests below ``root``; those of earlier landings stay as
    they are unless their batch is landed again.

    Entities are independent, so their landing jobs are submitted from a few
    driver threads at once and share the cluster.
    """
    from concurrent.futures import ThreadPoolExecutor

    def one(item):
        entity, extract = item
        contract = CONTRACTS[entity]
        landed = None if batches is None else batches.where(F.col("entity") == entity).select("batch_id", "ingest_date")
        land(extract, contract, root, source, batches=landed)
        landed = extract.select("batch_id", "ingest_date") if landed is None else landed
        return build_manifests(spark, root, contract, landed, extra_presence(extract, contract), source, arrived_at)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        built = [m for m in pool.map(one, extracts.items()) if m is not None]
    if built:
        manifest = reduce(lambda a, b: a.unionByName(b), built)
        (
            manifest.repartition("batch_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("entity", "ingest_date", "batch_id")
            .parquet(manifests_folder(root))
        )
    return store.read_or_empty(spark, manifests_folder(root), MANIFEST_SCHEMA)


def scan_delimited(spark: SparkSession, folder: str, contract: EntityContract, with_extras: bool = False) -> DataFrame:
    """Read landed CSV parts back as all-text rows named by the contract.

    Empty fields read as '' (never NULL) and every other value exactly as
    written; ingest_date and batch_id come from the folder names, the batch
    id as text even when all digits. A missing location is an error.
    """
    names = [*contract.column_names, *(contract.known_extras if with_extras else ())]
    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in names]
        + [T.StructField("ingest_date", T.DateType()), T.StructField("batch_id", T.StringType())]
    )
    df = spark.read.schema(schema).options(**CSV_READ_OPTIONS).option("pathGlobFilter", "*.csv").csv(folder)
    return df.na.fill("", subset=names)


def delivery_options(contract: EntityContract) -> dict[str, str]:
    """How the entity's deliveries are written: as landed files are, in the contract's delimiter and encoding."""
    return {**CSV_READ_OPTIONS, "sep": contract.delimiter, "encoding": contract.encoding}


def read_delivery(spark: SparkSession, folder: str, contract: EntityContract) -> DataFrame:
    """A partner's headerless text files as an extract to land: text columns by
    the contract, ingest_date and batch_id from the folder names.

    A missing folder is an error. A record with too few or too many fields
    stops the read instead of shifting values.
    """
    schema = ", ".join(f"`{c}` string" for c in contract.column_names) + ", ingest_date date, batch_id string"
    options = delivery_options(contract) | {"mode": "FAILFAST"}
    return spark.read.schema(schema).options(**options).csv(folder).na.fill("", subset=contract.column_names)


def content_check(spark: SparkSession, root: str, manifests: DataFrame) -> DataFrame:
    """Recount each manifest file's CSV records and sniff their field counts.

    Per manifest file: the rows it claims, the records actually in the file
    (a truncated last record included), and the records whose field count
    differs from the manifest schema's column count. Each entity's folder is
    read once per schema width in use; quoted commas and line breaks do not
    split fields or records.
    """
    files = manifests.select(
        "batch_id", "entity", F.size("schema").alias("width"), F.explode("files").alias("f")
    ).select("batch_id", "entity", "width", F.col("f.key").alias("file_key"), F.col("f.rows").alias("manifest_rows"))
    shapes = files.select("entity", "width").distinct().collect()
    counted = []
    for shape in shapes:
        folder = entity_folder(root, shape["entity"])
        per_file = record_counts(spark, folder, shape["width"]).select(
            _key_below(F.col("path"), root).alias("file_key"),
            F.col("rows").alias("counted_rows"),
            "malformed_rows",
            F.lit(shape["entity"]).alias("entity"),
            F.lit(shape["width"]).alias("width"),
        )
        counted.append(per_file)
    if not counted:
        return files.select("batch_id", "file_key", "manifest_rows").withColumn("counted_rows", F.lit(0))
    counts = reduce(lambda a, b: a.unionByName(b), counted)
    joined = files.join(counts, ["entity", "width", "file_key"], "left")
    counted_rows = F.coalesce("counted_rows", F.lit(0)).cast("bigint")
    malformed = F.coalesce("malformed_rows", F.lit(0)).cast("bigint")
    return joined.select(
        "batch_id", "file_key", F.col("manifest_rows").cast("bigint"), counted_rows.alias("counted_rows"),
        malformed.alias("malformed_rows"),
        ((counted_rows == F.col("manifest_rows")) & (malformed == 0)).alias("ok"),
    )
