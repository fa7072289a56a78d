"""Document quality by hierarchical empirical Bayes.

A classifier of surface features gives each document's own evidence. Sites and
the paths below them add what is known of their other documents: posteriors
from grouped sums, shrunk from path to site and from site to the corpus, the
more so the fewer documents they have.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.llm.common import attach, documents, stored

# Labelled documents the classifier is fitted to, at most about this many;
# they are chosen by a hash of the id.
TRAINING_ROWS = 50_000
FEATURES = ("upper case", "symbols", "digits", "distinct words", "distinct lines", "word length", "very short")
# Words among which distinct ones are counted, so that long texts compare with short ones.
STRETCH = 200
UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
# Evidence is kept within this many units of log-odds.
LIMIT = 12.0


def surface(text: bytes) -> tuple[float, ...]:
    """The FEATURES of a UTF-8 text."""
    words = text.split()
    size, count = len(text) or 1, len(words) or 1
    distinct = sum(len(set(words[i : i + STRETCH])) for i in range(0, len(words), STRETCH))
    lines = text.splitlines() or [b""]
    left = [size - len(text.translate(None, x)) for x in (UPPER, SYMBOLS, DIGITS)]
    upper, symbols, digits = ((n - (size - len(text))) / size for n in left)
    return upper, symbols, digits, distinct / count, len(set(lines)) / len(lines), min(size / count, 20.0), float(count < 5)


def surfaces(docs: DataFrame, id_col: str, text_col: str, site: Column, path: Column) -> DataFrame:
    """(id, site, path, features) per row; a NULL site or path counts as an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [surface(t.as_py() or b"") for t in batch.column(3)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(found, pa.list_(pa.float64()))], ["id", "site", "path", "features"]
            )

    rows = docs.select(
        docs[id_col].cast("bigint").alias("id"),
        F.coalesce(site.cast("string"), F.lit("")).alias("site"),
        F.coalesce(path.cast("string"), F.lit("")).alias("path"),
        docs[text_col].cast("binary").alias("text"),
    )
    return rows.mapInArrow(run, "id bigint, site string, path string, features array<double>")


def expand(x: np.ndarray) -> np.ndarray:
    """Features with their squares and a constant."""
    return np.column_stack([np.ones(len(x)), x, x**2])


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a ridge logistic regression over ``expand(x)``, by Newton's method."""
    x = expand(x)
    scale = np.maximum(x.std(axis=0), 1e-3)
    scale[0] = 1.0
    x, w = x / scale, np.zeros(x.shape[1])
    penalty = ridge * np.eye(len(w))
    penalty[0, 0] = 1e-6
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (p - y) + penalty @ w)
    return w / scale


def log_odds(p: Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))


def strength(groups: DataFrame, mean: float) -> float:
    """How many documents the prior of a group counts for, by the method of
    moments: few where groups differ much, many where they hardly do."""
    spread = groups.where("n > 1").agg(
        F.avg((F.col("good") / F.col("n") - F.lit(mean)) ** 2).alias("all"), F.avg(mean * (1 - mean) / F.col("n")).alias("chance")
    ).first()
    between = max(1e-6, (spread["all"] or 0.0) - (spread["chance"] or 0.0))
    return min(1e6, max(1.0, mean * (1 - mean) / between - 1))


def assess(
    docs: DataFrame,
    labels: DataFrame,
    site: Column,
    path: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    most_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """(id, evidence, prior, quality) per row of ``docs``.

    ``labels`` names good (1) and bad (0) documents by id; others are ignored.
    ``evidence`` is the classifier's log-odds against its average, ``prior``
    the expected share of good documents in the path, the row itself left out,
    and ``quality`` the posterior probability. Without labels of both kinds
    every document has quality 1. NULL and empty texts are judged like any
    other; repeated rows give repeated results.
    """
    rows = stored(surfaces(docs, id_col, text_col, site, path), "surfaces")
    known = labels.select(labels[id_col].alias("id"), labels[label_col].cast("double").alias("label")).where("label IN (0, 1)")
    share = min(1.0, most_rows / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.lit(round(share * 1_000_000)))
    sample = rows.join(known, "id").select("features", "label").collect()
    y = np.array([r.label for r in sample])
    if len(set(y)) < 2:
        return rows.select("id", F.lit(0.0).alias("evidence"), F.lit(1.0).alias("prior"), F.lit(1.0).alias("quality"))
    x = np.array([r.features for r in sample])
    weights, n, mean = fit(x, y), len(FEATURES), float(y.mean())
    score = F.lit(float(weights[0])) - F.lit(float(np.log(mean / (1 - mean))))
    for i in range(n):
        value = F.col("features")[i]
        score = score + value * float(weights[1 + i]) + value * value * float(weights[1 + n + i])
    # A group is known by its path and site together.
    scored = rows.select("id", "site", F.xxhash64("site", "path").alias("place"),
                         F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), score)).alias("evidence"))
    base = F.lit(float(np.log(mean / (1 - mean))))
    scored = stored(scored.withColumn("p", 1 / (1 + F.exp(-(F.col("evidence") + base)))), "scores")

    paths = scored.groupBy("site", "place").agg(F.sum("p").alias("good"), F.count(F.lit(1)).alias("n"))
    paths = stored(paths, "paths")
    sites = paths.groupBy("site").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    whole = sites.agg(F.sum("good") / F.sum("n")).first()[0]
    of_site, of_path = strength(sites, whole), strength(paths, whole)
    sites = sites.select("site", ((F.col("good") + of_site * whole) / (F.col("n") + of_site)).alias("site_share"))
    paths = stored(paths.join(sites, "site").drop("site"), "shares")
    judged = attach(scored, paths, "place", "n", scored.count())
    prior = (F.col("good") - F.col("p") + of_path * F.col("site_share")) / (F.col("n") - 1 + of_path)
    judged = judged.select("id", "evidence", prior.alias("prior"))
    return judged.withColumn("quality", 1 / (1 + F.exp(-(F.col("evidence") + log_odds(F.col("prior"))))))


def assess_documents(docs: DataFrame, folder: str) -> DataFrame:
    """``assess`` over the corpus table: a document's site is its source, the path below it its language."""
    labels = docs.sparkSession.read.parquet(os.path.join(folder, "labels.parquet"))
    return assess(docs, labels, docs["source"], docs["lang"])


def drop_poor(docs: DataFrame, folder: str, at_least: float = 0.5) -> DataFrame:
    """``docs`` without those whose quality is below ``at_least``; rows with a NULL id stay."""
    poor = assess_documents(docs, folder).where(F.col("quality") < at_least).select(F.col("id").alias("doc_id")).distinct()
    return docs.join(poor, "doc_id", "left_anti").select(docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's own evidence, what its site leads to expect, and its quality."""
    found = assess_documents(documents(spark, folder), folder)
    return found.withColumnRenamed("id", "doc_id").withColumn("kept", F.col("quality") >= 0.5)
