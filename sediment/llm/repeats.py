"""Removal of long passages that repeat across documents, by recompression.

Rounds of naming replace short runs of a token and then pairs of neighbours by
new symbols. A name is a hash of what it stands for, so equal substrings get
the same interior symbols in every document without any exchange. Top-level
symbols, phrases that start where a symbol is smallest among its neighbours,
are compared over the whole corpus; only documents that share one are read
again, and every window with a shared phrase is compared in full length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.llm.common import attach, documents, stored

# Words of a passage that count as a repeat.
WINDOW = 50
# Runs of up to RUN equal words become one symbol, as do neighbours that span
# up to twice as many words, in two rounds. The parse of a window can then
# depend on its surroundings only in the first and last 3 + 3 + 5 words.
RUN = 3
EDGE = RUN + RUN + (2 * RUN - 1)
# A phrase starts at the smallest symbol of any REACH words, so each window
# holds, past its edge, a phrase that starts and ends inside it.
REACH = 20
PHRASE = WINDOW - EDGE - REACH + 1
BASES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
MIX = np.uint64(0xD6E8FEB86659FD93)
NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
# Rows sent on together.
BATCH_ROWS = 200_000


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one-to-one."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(32))


def token_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


class Spans:
    """Hashes of all spans of a given length, by a polynomial over the tokens."""

    def __init__(self, base: np.uint64):
        self.base, self.inverse = base, np.uint64(pow(int(base), -1, 1 << 64))
        self.powers = self.inverses = np.ones(1, np.uint64)

    def __call__(self, tokens: np.ndarray, length: int) -> np.ndarray:
        n = len(tokens)
        if len(self.powers) < n:
            steps = np.ones(2 * n, np.uint64)
            steps[1:] = self.base
            self.powers = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = self.inverse
            self.inverses = np.cumprod(steps, dtype=np.uint64)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(tokens * self.powers[:n], dtype=np.uint64, out=sums[1:])
        return mixed((sums[length:] - sums[:-length]) * self.inverses[: n - length + 1])


def symbols(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names and start positions of the symbols after the naming rounds."""
    n = len(tokens)
    firsts = np.append(0, np.flatnonzero(tokens[1:] != tokens[:-1]) + 1)
    lengths = np.diff(np.append(firsts, n))
    short = lengths <= RUN
    is_start = np.repeat(~short, lengths)
    is_start[firsts] = True
    starts = np.flatnonzero(is_start)
    names = mixed(tokens[starts] + np.repeat(np.where(short, lengths, 1), np.where(short, 1, lengths)).astype(np.uint64))
    for salt in (1, 2):
        lengths = np.diff(np.append(starts, n))
        opens = (mixed(names + np.uint64(salt)) & np.uint64(1)).astype(bool)
        pairs = np.flatnonzero(opens[:-1] & ~opens[1:] & (lengths[:-1] + lengths[1:] <= 2 * RUN))
        names[pairs] = mixed(names[pairs] * MIX + names[pairs + 1])
        keep = np.ones(len(names), bool)
        keep[pairs + 1] = False
        names, starts = names[keep], starts[keep]
    return names, starts


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every stretch of ``width`` values."""
    span = 1
    while 2 * span <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return pick(values[:-rest], values[rest:]) if rest else values


def symbol_values(tokens: np.ndarray) -> np.ndarray:
    """The name of the symbol that starts at each word, NONE within symbols."""
    names, starts = symbols(tokens)
    values = np.full(len(tokens), NONE)
    values[starts] = names
    return values


def phrase_starts(tokens: np.ndarray) -> np.ndarray:
    """Where phrases start: symbols smallest within some stretch of REACH words."""
    values = symbol_values(tokens)
    least = np.zeros(len(tokens) + REACH - 1, np.uint64)
    least[REACH - 1 : len(tokens)] = sliding(values, REACH, np.minimum)
    found = np.flatnonzero((sliding(least, REACH, np.maximum) == values) & (values != NONE))
    return found[found <= len(tokens) - PHRASE]


def window_starts(tokens: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Windows whose own phrase, the smallest past their edge, is among the ``shared`` ones.

    An equal window elsewhere has the same phrase in the same place.
    """
    values = symbol_values(tokens)
    known = np.full(len(tokens), NONE)
    known[shared] = values[shared]
    least, least_known = (sliding(x[EDGE:], REACH, np.minimum) for x in (values, known))
    return np.flatnonzero((least == least_known)[: len(tokens) - WINDOW + 1])


def parse(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, n_words, sha, phrases, starts): digest of the words joined by blanks,
    and hash and position of each top-level phrase."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans, empty = Spans(BASES[0]), np.empty(0, np.int64)
        for batch in batches:
            counts, digests, phrases, places = [], [], [], []
            for text in batch.column(1):
                words = (text.as_py() or b"").split()
                counts.append(len(words))
                digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
                if len(words) < WINDOW:
                    phrases.append(empty)
                    places.append(empty)
                    continue
                tokens = token_hashes(words)
                at = phrase_starts(tokens)
                phrases.append(spans(tokens, PHRASE)[at].view(np.int64))
                places.append(at)
            lists = [pa.array(x, pa.list_(kind)) for x, kind in ((phrases, pa.int64()), (places, pa.int32()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.string()), *lists],
                ["id", "n_words", "sha", "phrases", "starts"],
            )

    rows = docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].cast("binary").alias("text"))
    return rows.mapInArrow(run, "id bigint, n_words bigint, sha string, phrases array<bigint>, starts array<int>")


def windows(found: DataFrame) -> DataFrame:
    """(id, start, h1, h2) of each window whose phrase starts at one of ``starts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = map(Spans, BASES)
        held: list[list[np.ndarray]] = [[], [], [], []]

        def rows() -> pa.RecordBatch:
            columns = [np.concatenate(x) if x else np.empty(0, np.int64) for x in held]
            for x in held:
                x.clear()
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["id", "start", "h1", "h2"])

        size = 0
        for batch in batches:
            for i, text, starts in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                tokens = token_hashes(text.as_py().split())
                near = window_starts(tokens, np.asarray(starts.values, np.int64))
                for x, column in zip(held, (np.full(len(near), i), near, first(tokens, WINDOW)[near].view(np.int64),
                                            second(tokens, WINDOW)[near].view(np.int64))):
                    x.append(column)
                size += len(near)
                if size >= BATCH_ROWS:
                    yield rows()
                    size = 0
        if size:
            yield rows()

    return found.select("id", "text", "starts").mapInArrow(run, "id bigint, start int, h1 bigint, h2 bigint")


def without_windows(found: DataFrame) -> DataFrame:
    """(id, n_removed, kept): ``text`` without the words that the windows starting at ``starts`` cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, starts in zip(batch.column(1), batch.column(2)):
                words = text.as_py().split()
                edges = np.zeros(len(words) + 1, np.int64)
                at = np.asarray(starts.values, np.int64)
                np.add.at(edges, at, 1)
                np.add.at(edges, at + WINDOW, -1)
                covered = np.cumsum(edges[:-1]) > 0
                removed.append(int(covered.sum()))
                kept.append(b" ".join([words[i] for i in np.flatnonzero(~covered)]).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["id", "n_removed", "kept"]
            )

    return found.select("id", "text", "starts").mapInArrow(run, "id bigint, n_removed bigint, kept string")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_removed, sha, kept) per row of ``docs``.

    Each word in a window of WINDOW words that also starts in a document of a
    smaller id is removed. ``kept`` is the rest, joined by blanks, where only
    a part was removed (else NULL); ``sha`` is the SHA-256 of what is left.
    A text equal to an earlier one goes whole, by its digest, if it has a
    window at all. NULL and empty texts have no words. Rows with one id count
    as one document.
    """
    parsed = stored(parse(docs, id_col, text_col), "phrases")
    total = parsed.count()
    texts = parsed.groupBy("sha").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    texts = stored(texts.where("n > 1"), "texts")
    copies = attach(parsed.select("id", "sha"), texts, "sha", "n", total).where("id > first_id")
    copies = stored(copies.select("id").distinct(), "copies")

    phrases = parsed.select(
        "id", F.xxhash64("sha").alias("content"), F.inline(F.arrays_zip(F.col("phrases").alias("phrase"), F.col("starts").alias("start")))
    ).toDF("id", "content", "phrase", "start")
    shared = phrases.groupBy("phrase").agg(
        F.min("content").alias("low"), F.max("content").alias("high"), F.count(F.lit(1)).alias("n")
    )
    shared = stored(shared.where("low <> high").select("phrase", "n"), "shared")
    count = parsed.agg(F.sum(F.size("phrases"))).first()[0] or 0
    found = attach(phrases.drop("content"), shared, "phrase", "n", count).join(copies, "id", "left_anti")
    found = found.groupBy("id").agg(F.collect_set("start").alias("starts"))
    rows = docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].cast("binary").alias("text"))
    found = stored(rows.join(found, "id"), "candidates")

    near = stored(windows(found), "windows")
    repeats = near.groupBy("h1", "h2").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.count(F.lit(1)).alias("n"))
    repeats = stored(repeats.where("first_id < last_id").drop("last_id"), "repeats")
    covered = attach(near, repeats, ["h1", "h2"], "n", near.count()).where("id > first_id")
    covered = covered.groupBy("id").agg(F.collect_set("start").alias("starts"))
    cut = without_windows(found.drop("starts").join(covered, "id")).dropDuplicates(["id"])

    whole = copies.select("id", F.lit(True).alias("is_copy"))
    gone = F.col("is_copy").isNotNull() & (F.col("n_words") >= WINDOW)
    kept = F.when(gone, F.lit("")).otherwise(F.col("kept"))
    return (
        parsed.select("id", "n_words", "sha")
        .join(whole, "id", "left")
        .join(cut, "id", "left")
        .select(
            "id",
            "n_words",
            F.when(gone, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
            F.when(kept.isNull(), F.col("sha")).otherwise(F.sha2(kept, 256)).alias("sha"),
            kept.alias("kept"),
        )
    )


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words repeat a passage of an earlier document, and a digest of the rest."""
    result = repeated_passages(documents(spark, folder))
    return result.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.col("sha").alias("kept_sha256"))
