"""Arrival checks: is every landed batch complete and intact before it is refined?

A batch's manifest lists the files the lander wrote with their sizes and MD5
digests. The store's listing says what is actually there. A batch is admitted
only when every listed file exists with the claimed size and digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sediment.contracts import PROCESSED_STAGES, QUARANTINED

MANIFEST_COLUMNS = (
    "batch_id",
    "entity",
    "source",
    "ingest_date",
    "prefix",
    "row_count",
    "file_count",
    "files",
    "watermark_used",
    "ceiling_used",
    "load_type",
    "arrived_at",
    "schema",
    "bytes_extra",
)


def latest_manifests(manifests: DataFrame) -> DataFrame:
    """One manifest per batch: copies count once, and among differing
    manifests of a batch the latest ``arrived_at`` counts.

    An aggregation, not a window, so a batch delivered many times is combined
    map-side instead of gathered into one task.
    """
    cols = [c for c in MANIFEST_COLUMNS if c in manifests.columns and c != "batch_id"]
    ordered = ["arrived_at"] + [c for c in cols if c != "arrived_at"]
    picked = manifests.groupBy("batch_id").agg(F.max(F.struct(*ordered)).alias("_m"))
    return picked.select("batch_id", *[F.col(f"_m.{c}").alias(c) for c in cols])


def file_checks(manifests: DataFrame, listing: DataFrame) -> DataFrame:
    """One row per manifest file with the first problem found for it, if any."""
    files = manifests.select(
        "batch_id", "entity", F.posexplode("files").alias("pos", "f")
    ).select("batch_id", "entity", "pos", F.col("f.key").alias("key"), F.col("f.bytes").alias("bytes"),
             F.col("f.checksum").alias("checksum"), F.col("f.rows").alias("rows"))
    store = listing.select("file_key", "size_bytes", "md5")
    joined = files.join(store, files.key == store.file_key, "left")
    problem = (
        F.when(F.col("file_key").isNull(), F.concat(F.lit("missing file "), F.col("key")))
        .when(~F.col("size_bytes").eqNullSafe(F.col("bytes")), F.concat(F.lit("size mismatch on "), F.col("key")))
        .when(~F.col("md5").eqNullSafe(F.col("checksum")), F.concat(F.lit("checksum mismatch on "), F.col("key")))
    )
    return joined.select("batch_id", "entity", "pos", "key", "bytes", "rows", "size_bytes", "md5", problem.alias("problem"))


def arrival_verdicts(manifests: DataFrame, listing: DataFrame, allow_empty: bool = False) -> DataFrame:
    """One verdict per batch: ``row_count is zero`` first, then the first
    failing file in manifest order, else ``ok``. The registry plays no part.

    ``allow_empty`` admits batches of no rows, as of a window without changes."""
    m = latest_manifests(manifests)
    first_problem = (
        file_checks(m, listing)
        .where(F.col("problem").isNotNull())
        .groupBy("batch_id")
        .agg(F.min(F.struct("pos", "problem")).alias("_p"))
        .select("batch_id", F.col("_p.problem").alias("problem"))
    )
    least = 0 if allow_empty else 1
    reason = (
        F.when(F.col("row_count").isNull() | (F.col("row_count") < least), F.lit("row_count is zero"))
        .otherwise(F.coalesce(F.col("problem"), F.lit("ok")))
    )
    return (
        m.join(first_problem, "batch_id", "left")
        .select("batch_id", "entity", reason.alias("reason"))
        .select("batch_id", "entity", (F.col("reason") == "ok").alias("ok"), "reason")
    )


def admitted_batches(manifests: DataFrame, listing: DataFrame) -> DataFrame:
    """Batches whose verdict is ok, with their manifest's arrival time and date."""
    verdicts = arrival_verdicts(manifests, listing).where("ok").select("batch_id")
    m = latest_manifests(manifests).select("batch_id", "entity", "ingest_date", "arrived_at", "ceiling_used",
                                            "watermark_used", "load_type", "row_count", "prefix")
    return m.join(verdicts, "batch_id", "left_semi")


def processed_batches(events: DataFrame) -> DataFrame:
    """(batch_id, entity) pairs the registry shows validated or further, or quarantined."""
    return (
        events.where(F.col("stage").isin(*PROCESSED_STAGES))
        .select("batch_id", "entity")
        .distinct()
    )


def skip_processed(manifests: DataFrame, events: DataFrame) -> DataFrame:
    """Landed batches still to be checked: no processed stage in the registry."""
    m = latest_manifests(manifests).select("batch_id", "entity", "ingest_date", "arrived_at")
    return m.join(processed_batches(events), ["batch_id", "entity"], "left_anti")


def gate_results(manifests: DataFrame, listing: DataFrame, events: DataFrame) -> DataFrame:
    """The arrival gate's result per batch: skipped, or checked with a verdict."""
    m = latest_manifests(manifests).select("batch_id", "entity")
    done = processed_batches(events).withColumn("_done", F.lit(True))
    verdicts = arrival_verdicts(manifests, listing).select("batch_id", "ok", "reason")
    joined = m.join(done, ["batch_id", "entity"], "left").join(verdicts, "batch_id", "left")
    skipped = F.coalesce(F.col("_done"), F.lit(False))
    return joined.select(
        "batch_id",
        "entity",
        F.when(~skipped, F.col("ok")).alias("ok"),
        F.when(~skipped, F.col("reason")).alias("reason"),
        skipped.alias("skipped"),
    )


def store_key(prefix: Column | str) -> Column:
    """A manifest prefix without its 'scheme://bucket/' part, as keys are listed."""
    p = F.col(prefix) if isinstance(prefix, str) else prefix
    return F.regexp_replace(p, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*/", "")


def folder_prefixes(key: Column | str) -> Column:
    """Every enclosing folder of an object key, each ending in '/'."""
    parts = F.split(F.col(key) if isinstance(key, str) else key, "/")
    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
        lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")),
    )


def quarantine_plan(results: DataFrame, manifests: DataFrame, listing: DataFrame) -> DataFrame:
    """Every stored object of each failed batch and where it moves.

    A batch's objects are those under its landing prefix, listed in the
    manifest or not (stray temporary parts go too).
    """
    failed = results.where((~F.col("skipped")) & (~F.col("ok"))).select("batch_id", "entity", "reason")
    prefixes = latest_manifests(manifests).select("batch_id", store_key("prefix").alias("_prefix"))
    failed = failed.join(prefixes, "batch_id")
    # "Starts with the prefix" as an equi-join: each object is offered under
    # every folder above it (a handful per key), never as a cross join.
    objects = listing.select("file_key", "size_bytes", F.explode(folder_prefixes("file_key")).alias("_prefix"))
    moved = objects.join(failed, "_prefix")
    return moved.select(
        "batch_id",
        "entity",
        F.col("file_key").alias("source_key"),
        F.concat_ws(
            "/", F.lit("quarantine"), F.col("entity"), F.col("batch_id"), F.substring_index("file_key", "/", -1)
        ).alias("quarantine_key"),
        "size_bytes",
        "reason",
    )


def apply_quarantine(listing: DataFrame, plan: DataFrame) -> DataFrame:
    """The store's listing after the planned moves: each object under its new key."""
    moves = plan.select(F.col("source_key").alias("file_key"), "quarantine_key")
    return (
        listing.join(moves, "file_key", "left")
        .select(F.coalesce("quarantine_key", "file_key").alias("file_key"), "size_bytes", "md5", "last_modified")
    )


def registry_marks(results: DataFrame, manifests: DataFrame, marked_at) -> DataFrame:
    """Registry events for the checked batches: VALIDATED with the row count or
    QUARANTINED with the reason."""
    counts = latest_manifests(manifests).select("batch_id", "row_count")
    checked = results.where(~F.col("skipped")).join(counts, "batch_id", "left")
    stage = F.when(F.col("ok"), F.lit("VALIDATED")).otherwise(F.lit(QUARANTINED))
    detail = F.when(
        F.col("ok"), F.create_map(F.lit("row_count"), F.col("row_count").cast("string"))
    ).otherwise(F.create_map(F.lit("reason"), F.col("reason")))
    return checked.select(
        "batch_id",
        "entity",
        stage.alias("stage"),
        F.when(F.col("ok"), F.lit(1)).cast("int").alias("stage_index"),
        detail.alias("detail"),
        F.lit(marked_at).cast("timestamp").alias("updated_at"),
    )


def stray_objects(manifests: DataFrame, listing: DataFrame) -> DataFrame:
    """Stored objects under a batch's landing folder that its manifest does not list.

    Leftovers such as temporary parts of an interrupted upload: they are not
    data, but they occupy the store and a quarantine carries them along.
    """
    m = latest_manifests(manifests)
    prefixes = m.select("batch_id", "entity", store_key("prefix").alias("_prefix"))
    listed = m.select(F.explode("files.key").alias("file_key")).distinct()
    objects = listing.select("file_key", "size_bytes", "last_modified",
                             F.explode(folder_prefixes("file_key")).alias("_prefix"))
    under = objects.join(prefixes, "_prefix")
    return under.join(listed, "file_key", "left_anti").select(
        "batch_id", "entity", "file_key", "size_bytes", "last_modified"
    )


def vanished_batches(manifests: DataFrame, listing: DataFrame) -> DataFrame:
    """Landed batches whose folder holds no data file any more, and whether
    their files lie in quarantine.

    Data files end in ``.csv`` and do not start with ``_`` or ``.``.
    """
    m = latest_manifests(manifests).select("batch_id", "entity", "ingest_date", "prefix", "row_count")
    m = m.withColumn("_prefix", store_key("prefix"))
    files = listing.where(F.col("file_key").endswith(".csv"))
    folders = files.select("file_key", F.explode(folder_prefixes("file_key")).alias("_prefix"))
    data = folders.where(~F.substring_index("file_key", "/", -1).rlike(r"^[_.]")).select("_prefix")
    moved = folders.select(F.col("_prefix").alias("_quarantine")).where(F.col("_quarantine").startswith("quarantine/")).distinct()
    gone = m.join(data, "_prefix", "left_anti")
    gone = gone.withColumn("_quarantine", F.concat_ws("/", F.lit("quarantine"), "entity", "batch_id", F.lit("")))
    return gone.join(moved.withColumn("_moved", F.lit(True)), "_quarantine", "left").select(
        "batch_id", "entity", "ingest_date", "prefix", "row_count", F.coalesce("_moved", F.lit(False)).alias("quarantined")
    )
