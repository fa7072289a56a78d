"""Phrases whose words occur together more often than apart, per language.

Frequent words get numbers by falling frequency. A pair of neighbours is then a
cell of a large square that is cut into tiles: crowded tiles are counted in
place, sparse ones by sorting. Frequent pairs are numbered in turn and paired
with the word behind them, which gives phrases of three words.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sediment.llm.common import documents, stored

LEAST_FOUND = 10
BEST = 2000
# A phrase goes if a longer one that holds it has at least this percentage of its occurrences.
ABSORBED = 50
UNKNOWN = "und"
# Words and pairs that are counted by number; those beyond are counted by their text.
MOST_NUMBERED = 1 << 18
# Languages with numbered words: a key holds the language's number and those of three words.
MOST_LANGUAGES = 1 << 9
# Cells of a filter that tells which other words and pairs are frequent.
FILTER_CELLS = 1 << 22
# Side of a tile, and the occurrences from which it is counted in place.
TILE = 1 << 8
CROWDED = 1 << 12
# Words of text that a task holds at once, and four times its distinct phrases of a language.
BATCH_WORDS = 1 << 20

# 0xFF, which no UTF-8 text holds, stands for the characters that end a piece.
BREAK = b"\xff"
CUT = bytes(
    0xFF if chr(c) in ".,;:!?\n\v\f\r" else ord(chr(c).lower()) if 65 <= c <= 90 else c for c in range(256)
)


def words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text, A-Z in lower case, with BREAK between pieces and at the end."""
    return (text or b"").translate(CUT).replace(BREAK, b" \xff ").split() + [BREAK]


def text_batch(lang: str, found: Counter) -> pa.RecordBatch:
    """(lang, phrase, found) of counted phrases."""
    phrases = pa.array(list(found), pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(found), pa.string()), phrases, pa.array(list(found.values()), pa.int64())], ["lang", "phrase", "found"]
    )


def word_counts(texts: DataFrame) -> DataFrame:
    """(lang, phrase, found): how often each word occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, found in counts.items():
                found.pop(BREAK, None)
                yield text_batch(lang, found)
            counts.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts[lang].update(words(text.as_py()))
                if len(counts[lang]) >= BATCH_WORDS // 4:
                    yield from counted()
        yield from counted()

    counts = texts.mapInArrow(run, "lang string, phrase string, found bigint")
    return counts.groupBy("lang", "phrase").agg(F.sum("found").alias("found"))


def tiled_counts(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of numbers and how often each occurs."""
    columns = int(right.max(initial=0)) // TILE + 1
    tile = left // TILE * columns + right // TILE
    cell = left % TILE * TILE + right % TILE
    order = np.argsort(tile, kind="stable")
    tile, cell = tile[order], cell[order]
    cuts = np.flatnonzero(np.diff(tile, prepend=-1, append=-1))
    crowded = [(a, b) for a, b in zip(cuts, cuts[1:]) if b - a >= CROWDED]
    keys, counts, sparse = [], [], np.ones(len(tile), bool)
    for a, b in crowded:
        dense = np.bincount(cell[a:b], minlength=TILE * TILE)
        seen = np.flatnonzero(dense)
        keys.append(tile[a] * TILE * TILE + seen)
        counts.append(dense[seen])
        sparse[a:b] = False
    rest, found = np.unique(tile[sparse] * TILE * TILE + cell[sparse], return_counts=True)
    key, count = np.concatenate([*keys, rest]), np.concatenate([*counts, found])
    tile, cell = np.divmod(key, TILE * TILE)
    return tile // columns * TILE + cell // TILE, tile % columns * TILE + cell % TILE, count


def filter_bits(phrases: DataFrame) -> np.ndarray:
    """Which of FILTER_CELLS cells hold one of the ``phrases`` (lang, phrase)."""
    cell = F.crc32(F.concat_ws(" ", "lang", "phrase").cast("binary")) % FILTER_CELLS
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (cell % 32).cast("int"))
    bits = phrases.groupBy((cell / 32).cast("int").alias("at")).agg(F.bit_or(bit).alias("bits"))
    held = np.zeros(FILTER_CELLS // 32, "<u4")
    for at, found in bits.toLocalIterator():  # at most one row per 32 cells
        held[at] = found
    return np.unpackbits(held.view(np.uint8), bitorder="little").astype(bool)


class Words:
    """The most frequent words, numbered by falling frequency in each language.

    A word is -3 if it is frequent without having a number, -1 if it is not
    frequent and -2 for the end of a piece. Of the words that are -3 a few may not be frequent.
    """

    def __init__(self, frequent: DataFrame, most: int):
        """``frequent`` holds (lang, phrase, found)."""
        top = frequent.orderBy(F.desc("found"), "lang", "phrase").limit(most).select("lang", "phrase").collect()
        self.words: dict[str, list[bytes]] = defaultdict(list)
        for lang, word in top:
            if lang in self.words or len(self.words) < MOST_LANGUAGES:
                self.words[lang].append(word.encode())
        self.langs = sorted(self.words)
        self.frequent = filter_bits(frequent)
        self.tables: dict[str, dict[bytes, int]] = {}

    def read(self, lang: str, found: list[bytes]) -> np.ndarray:
        if lang not in self.tables:
            self.tables[lang] = {word: i for i, word in enumerate(self.words.get(lang, ()))} | {BREAK: -2}
        numbers, start = self.tables[lang], crc32(lang.encode() + b" ")
        known = np.fromiter(map(numbers.get, found, repeat(-1)), np.int64, len(found))
        for i in np.flatnonzero(known == -1):
            if self.frequent[crc32(found[i], start) % FILTER_CELLS]:
                known[i] = -3
        return known

    def key(self, lang: str, parts: list[np.ndarray]) -> np.ndarray:
        """Phrases of numbered words of a language as whole numbers."""
        key = np.int64(self.langs.index(lang))
        for part in parts:
            key = key * MOST_NUMBERED + part
        return key

    def phrase(self, key: int, size: int) -> tuple[str, bytes]:
        found = []
        for _ in range(size):
            key, word = divmod(key, MOST_NUMBERED)
            found.append(word)
        lang = self.langs[key]
        return lang, b" ".join(self.words[lang][i] for i in reversed(found))


class Pairs:
    """The most frequent pairs of numbered words, numbered in turn by falling frequency.

    If they are ``complete``, other pairs of numbered words are infrequent.
    """

    def __init__(self, numbered: DataFrame, frequent: DataFrame, most: int):
        """``numbered`` holds (key, found) and ``frequent`` all pairs as (lang, phrase)."""
        top = numbered.orderBy(F.desc("found"), "key").limit(most + 1).select("key").toArrow().column(0).to_numpy()
        self.complete, top = len(top) <= most, top[:most]
        order = np.argsort(top, kind="stable")
        # What comes after the last key finds no number.
        self.keys, self.order = np.append(top[order], np.iinfo(np.int64).max), np.append(order, -1)
        self.by_number = top
        self.frequent = filter_bits(frequent)

    def read(self, key: np.ndarray) -> np.ndarray:
        """Number of each key, or -1."""
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.order[at], -1)


def split_pairs(numbers: Words, lang: str, found: list[bytes]) -> tuple[np.ndarray, np.ndarray, Iterator[bytes]]:
    """The pairs of words of a text that can be frequent: first and last word of
    those with numbers, and the texts of the others."""
    word = numbers.read(lang, found)
    first, last = word[:-1], word[1:]
    numbered = (first >= 0) & (last >= 0)
    wanted = (word >= 0) | (word == -3)
    others = np.flatnonzero(wanted[:-1] & wanted[1:] & ~numbered)
    return first[numbered], last[numbered], (b" ".join(found[i : i + 2]) for i in others)


def split_triples(numbers: Words, pairs: Pairs, lang: str, found: list[bytes]) -> tuple[np.ndarray, np.ndarray, Iterator[bytes]]:
    """The phrases of three words of a text that can be frequent: pair and last
    word of those with numbers, and the texts of the others."""
    word = numbers.read(lang, found)
    first, last = word[:-1], word[1:]
    numbered = (first >= 0) & (last >= 0)
    pair = np.full(len(first), -1, np.int64)
    if numbered.any():
        pair[numbered] = pairs.read(numbers.key(lang, [first[numbered], last[numbered]]))
    known = pair >= 0
    wanted = (word >= 0) | (word == -3)
    open_ = wanted[:-1] & wanted[1:] & ~(numbered if pairs.complete else known)
    start = crc32(lang.encode() + b" ")
    for i in np.flatnonzero(open_):
        open_[i] = pairs.frequent[crc32(b" ".join(found[i : i + 2]), start) % FILTER_CELLS]
    both = known[:-1] & known[1:]
    either = np.flatnonzero((known | open_)[:-1] & (known | open_)[1:] & ~both)
    return pair[:-1][both], word[2:][both], (b" ".join(found[i : i + 3]) for i in either)


def phrase_counts(texts: DataFrame, words_of: Broadcast, pairs_of: Broadcast | None = None) -> DataFrame:
    """(key, lang, phrase, found) of the frequent pairs of words or, given the pairs, phrases of three.

    Phrases whose parts all have numbers have a key, the others a language and a text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, pairs = words_of.value, pairs_of and pairs_of.value
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
        others: dict[str, Counter] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, parts in held.items():
                first, last, found = tiled_counts(*(np.concatenate(side) for side in zip(*parts)))
                key = pairs.by_number[first] * MOST_NUMBERED + last if pairs else numbers.key(lang, [first, last])
                none = pa.nulls(len(key), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(key, pa.int64()), none, none, pa.array(found, pa.int64())], names)
            for lang, found in others.items():
                yield pa.RecordBatch.from_arrays([pa.nulls(len(found), pa.int64()), *text_batch(lang, found).columns], names)
            held.clear()
            others.clear()

        names, size = ["key", "lang", "phrase", "found"], 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = words(text.as_py())
                first, last, rest = split_triples(numbers, pairs, lang, found) if pairs else split_pairs(numbers, lang, found)
                if len(first):
                    held[lang].append((first, last))
                others[lang].update(rest)
                size += len(found)
                if size >= BATCH_WORDS:
                    yield from counted()
                    size = 0
        yield from counted()

    counts = texts.mapInArrow(run, "key bigint, lang string, phrase string, found bigint")
    # Counted per task already, so rows are dealt out before Spark adds them up.
    counts = counts.repartition("key", "lang", "phrase").groupBy("key", "lang", "phrase").agg(F.sum("found").alias("found"))
    return counts.where(F.col("found") >= LEAST_FOUND)


def named(counts: DataFrame, words_of: Broadcast, size: int) -> DataFrame:
    """(lang, phrase, found) of the phrases of ``phrase_counts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [words_of.value.phrase(key, size) for key in batch.column(0).to_pylist()]
            columns = [pa.array([lang for lang, _ in found], pa.string()), pa.array([p for _, p in found], pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*columns, batch.column(1)], ["lang", "phrase", "found"])

    numbered = counts.where("key IS NOT NULL").select("key", "found").mapInArrow(run, "lang string, phrase string, found bigint")
    return numbered.union(counts.where("key IS NULL").select("lang", "phrase", "found"))


def frequent_phrases(texts: DataFrame, most_numbered: int = MOST_NUMBERED) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, found, size) of all phrases of up to three words found LEAST_FOUND
    times, and (lang, n), the number of words.

    A phrase is left out only if it or a part of it is infrequent.
    """
    share = texts.sparkSession.sparkContext.broadcast  # at most MOST_NUMBERED words, four times as many pairs as numbers, and filters
    counts = stored(word_counts(texts), "words")
    single = counts.where(F.col("found") >= LEAST_FOUND)
    numbers = share(Words(single, most_numbered))
    keys = stored(phrase_counts(texts, numbers), "pair-keys")
    double = stored(named(keys, numbers, 2), "pairs")
    pairs = share(Pairs(keys.where("key IS NOT NULL"), double, 4 * most_numbered))
    triple = named(stored(phrase_counts(texts, numbers, pairs), "triple-keys"), numbers, 3)
    sized = [part.withColumn("size", F.lit(i)) for i, part in enumerate((single, double, triple), 1)]
    return sized[0].union(sized[1]).union(sized[2]), counts.groupBy("lang").agg(F.sum("found").alias("n"))


def scored(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score, size): each longer phrase cut where its parts are least bound together."""
    word = F.split("phrase", " ")
    cut = lambda k: F.struct(
        F.lit(k).alias("k"), F.array_join(F.slice(word, 1, k), " ").alias("first"), F.array_join(F.slice(word, k + 1, 3), " ").alias("rest")
    )
    cuts = phrases.where("size > 1").withColumn("cut", F.explode(F.when(F.col("size") == 3, F.array(cut(1), cut(2))).otherwise(F.array(cut(1)))))
    cuts = cuts.select("lang", "phrase", "size", F.col("found").alias("a"), "cut.*")
    parts = phrases.where("size < 3").select("lang", "phrase", "found")
    cuts = cuts.join(parts.toDF("lang", "first", "l"), ["lang", "first"]).join(parts.toDF("lang", "rest", "r"), ["lang", "rest"])
    # Decimals of 38 digits hold the products exactly.
    wide = lambda c: F.col(c).cast("decimal(15,0)")
    cuts = cuts.withColumn("over", wide("a") * wide("a") * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("under", wide("l") * wide("r"))
    cuts = cuts.withColumn("score", F.expr("over div under"))
    least = cuts.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("least"))
    return least.select("lang", "phrase", "size", "a", "least.l", "least.r", "least.score")


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", best: int = BEST, most_numbered: int = MOST_NUMBERED
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``best`` phrases of two or three words of each language.

    ``a`` counts the phrase, ``l`` and ``r`` the parts it is cut into, ``n`` all
    words of the language. Phrases do not reach across punctuation or line
    breaks. A NULL text is empty, a NULL language is ``und``, repeated rows count each
    time, and an empty table gives an empty result.
    """
    texts = docs.select(F.coalesce(docs[lang_col].cast("string"), F.lit(UNKNOWN)).alias("lang"), docs[text_col].cast("binary").alias("text"))
    phrases, totals = frequent_phrases(texts, most_numbered)
    found = stored(scored(phrases), "phrases")
    word = F.split("phrase", " ")
    inner = F.explode(F.array(*[F.array_join(F.slice(word, k, 2), " ") for k in (1, 2)])).alias("phrase")
    holders = found.where("size = 3").select("lang", inner, F.col("a").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = found.join(holders, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < ABSORBED * F.col("a"), F.lit(True)) | (F.col("size") == 3))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases that mark each language of the documents."""
    return collocations(documents(spark, folder))
