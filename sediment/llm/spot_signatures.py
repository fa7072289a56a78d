"""Document fingerprints from SpotSigs: chains of content words behind anchors.

Function words are frequent in prose and rare in menus and lists. Each one
anchors a chain of the content words that follow it, as does every word of a
fixed eighth of all others, so that lists have signatures too. The set of
chains is a document's fingerprint, and the Jaccard likeness of two sets is pruned by
their lengths before any element is compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.llm.common import documents

# Frequent function words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "als auf das dem den der die ein eine für ist mit nicht sich und von zu "
    "au dans des du elle en est et il la le les par pas pour que qui sur un une "
    "como con del el es las los no por se su y"
).split()
CHAIN = 2
# One in so many other words is an anchor as well.
ALSO_ANCHORS = np.uint64(8)
LIKENESS = 0.8
# ASCII letters in lower case; other ASCII characters than letters and digits part words.
FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256)
)
SCALE = np.uint64(0x9E3779B97F4A7C15)


def hashed(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


ANCHOR_HASHES = np.sort(hashed([w.encode() for w in ANCHORS]))


def signatures(text: str) -> np.ndarray:
    """Sorted distinct 32-bit hashes of a text's chains.

    Each anchor gives the chain of itself and the next CHAIN content words,
    fewer at the end of the text. Without any such chain, every word anchors
    one. A text without words has no signatures.
    """
    tokens = hashed(text.encode("utf-8", "replace").translate(FOLD).split())
    at = np.minimum(np.searchsorted(ANCHOR_HASHES, tokens), len(ANCHOR_HASHES) - 1)
    is_anchor = (ANCHOR_HASHES[at] == tokens) | (tokens % ALSO_ANCHORS == 0)
    content = np.append(tokens[~is_anchor], np.zeros(CHAIN, np.uint64))
    anchors = np.flatnonzero(is_anchor)
    following = anchors - np.arange(len(anchors))  # content words before an anchor
    inside = following < len(content) - CHAIN
    anchors, following = anchors[inside], following[inside]
    if not len(anchors):
        content = np.append(tokens, np.zeros(CHAIN, np.uint64))
        anchors, following = np.arange(len(tokens)), np.arange(len(tokens)) + 1
    chain = tokens[anchors]
    for i in range(CHAIN):
        chain = (chain ^ (chain >> np.uint64(29))) * SCALE + content[np.minimum(following + i, len(content) - 1)]
    return np.unique(((chain ^ (chain >> np.uint64(32))) * SCALE) >> np.uint64(32)).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray, at_least: float = 0.0) -> float:
    """Jaccard likeness of two sorted sets; 0 where their lengths rule out ``at_least``."""
    shorter, longer = sorted((len(a), len(b)))
    if not longer:
        return 1.0
    if shorter < at_least * longer:
        return 0.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def as_text(found: np.ndarray) -> str:
    """A fingerprint as text: eight hex digits per signature, in order."""
    return found.astype(">u4").tobytes().hex()


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint, n_signatures) per row of ``docs``; NULL counts as an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [signatures(t.as_py() or "") for t in batch.column(1)]
            columns = [batch.column(0), pa.array(map(as_text, found), pa.string()), pa.array(map(len, found), pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "fingerprint", "n_signatures"])

    rows = docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].alias("text"))
    return rows.mapInArrow(run, "id bigint, fingerprint string, n_signatures int")


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of the start of ``following``."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def neighbours(docs: DataFrame) -> DataFrame:
    """Rows of (part, extra, id, text) in which each document of a part comes
    before the next one by descending id; the last one's follower is added as
    an ``extra`` row. The document behind the last of all is the first.

    Parts are ranges of ids between quantiles, so texts move once and no task
    holds more than its range.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.approxQuantile("id", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    cuts = sorted({int(c) for c in cuts})
    part = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= F.col("id"))) if cuts else F.lit(0)
    rows = docs.withColumn("part", F.coalesce(part, F.lit(0)))
    # One row per part: the first document of each follows the last of the part above.
    heads = sorted(tuple(r) for r in rows.groupBy("part").agg(F.max("id")).where("part IS NOT NULL").collect())
    follows = [(head, heads[(i + 1) % len(heads)][0]) for i, (_, head) in enumerate(heads) if head is not None]
    follows = spark.createDataFrame(follows, "id bigint, above int")
    own = F.struct("part", F.lit(0).alias("extra"))
    also = F.when(F.col("above").isNotNull(), F.struct(F.col("above").alias("part"), F.lit(1).alias("extra")))
    rows = rows.join(F.broadcast(follows), "id", "left")
    rows = rows.select(F.explode(F.array_compact(F.array(own, also))).alias("place"), "id", "text").select("place.*", "id", "text")
    return rows.repartition("part").sortWithinPartitions("part", "extra", F.col("id").desc_nulls_last(), "text")


def compare_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well fingerprints survive an edit and tell documents apart, per row of ``docs``.

    (id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next): each text is compared with its edited form, whose last third
    comes from the next document by descending id, and with that document.
    NULL counts as an empty text; an id that repeats comes once per row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
        held = None
        for batch in batches:
            out = []
            for part, extra, i, text in zip(*(c.to_pylist() for c in batch.columns[:3]), batch.column(3)):
                text = text.as_py() or ""
                here = (part, extra, i, text, signatures(text))
                if held and held[0] == part and not held[1]:
                    changed = edited(held[3], text)
                    found = signatures(changed)
                    out.append((
                        held[2], len(held[3]), hashlib.sha256(changed.encode("utf-8", "replace")).hexdigest(),
                        as_text(held[4]), as_text(found), likeness(held[4], found), likeness(held[4], here[4]),
                    ))
                held = here
            columns = zip(*out) if out else [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    rows = docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].alias("text"))
    return neighbours(rows).mapInArrow(
        run,
        "id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double",
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint beside that of an edited copy and their likeness."""
    return compare_edits(documents(spark, folder)).withColumnRenamed("id", "doc_id")
