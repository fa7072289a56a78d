"""Language identification of mixed-language text.

The script of a word narrows down its candidate languages, character trigrams
score it in each of them, and a Viterbi pass with a penalty for switching
labels spans of words. A document's language is that of most of its letters.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.llm.common import documents

# Trigrams are counted in this many cells, which bounds the model's size.
CELLS = 1 << 16
# Labelled documents a model is trained on, at most about this many; they are
# chosen by a hash of the id.
TRAINING_ROWS = 50_000
# What a change of language costs, in units of log-likelihood.
SWITCH = 12.0
# A language uses a script that holds at least this share of its letters.
SCRIPT_SHARE = 0.02
# Characters of text that are labelled together.
BATCH_CHARS = 1 << 22
UNKNOWN = "und"
SCRIPTS = ("LATIN", "GREEK", "CYRILLIC", "ARMENIAN", "HEBREW", "ARABIC", "DEVANAGARI", "BENGALI", "TAMIL", "THAI",
           "GEORGIAN", "HANGUL", "HIRAGANA", "KATAKANA", "CJK")


@cache
def scripts() -> np.ndarray:
    """Script number of every character: 0 for no letter, 1 for a letter of another script."""
    table = np.zeros(0x110000, np.uint8)
    numbers = {name: i + 2 for i, name in enumerate(SCRIPTS)}
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = numbers.get(unicodedata.name(char, "").split(" ")[0], 1)
    return table


def word_cells(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Trigram cells of all words, where each word's begin, its letters and its script.

    What is no letter counts as a blank, and each word ends with one.
    """
    text = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le", "replace"), np.uint32)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.append(0, np.cumsum(lengths)[:-1])
    script = scripts()[text]
    codes = np.where(script > 0, text, 32).astype(np.uint64)
    mixed = codes[:-2] * np.uint64(0x9E3779B1) + codes[1:-1] * np.uint64(0x85EBCA77) + codes[2:] * np.uint64(0xC2B2AE3D)
    cells = ((mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(48)).astype(np.int64) % CELLS
    cells = np.append(cells, 0)
    cells[starts[1:] - 1] = 0  # a cell that reaches into the next word says nothing
    letters = np.add.reduceat((script[1:] > 0).astype(np.int64), starts)
    return cells, starts, letters, np.maximum.reduceat(script[1:], starts)


def training_counts(rows: DataFrame) -> DataFrame:
    """(lang, cell, n) over ``rows`` of (text, lang); cells from CELLS on count letters by script."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = defaultdict(list)
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                texts[lang] += text.lower().split()
            for lang, words in texts.items():
                if words:
                    cells, _, letters, script = word_cells(words)
                    counts = np.bincount(np.append(cells, CELLS + np.repeat(script.astype(np.int64), letters)))
                    seen = np.flatnonzero(counts)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(seen)), pa.array(seen), pa.array(counts[seen])], ["lang", "cell", "n"]
                    )

    return rows.select("text", "lang").mapInArrow(run, "lang string, cell bigint, n bigint")


class LanguageModel:
    """Log-likelihoods of trigram cells per language, and the scripts each uses."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.langs = sorted(counts)
        table = np.array([counts[lang] for lang in self.langs]).reshape(len(self.langs), -1)
        cells, script = table[:, :CELLS] + 0.1, table[:, CELLS:]
        self.scores = np.log(cells / cells.sum(axis=1, keepdims=True)).T.astype(np.float32)
        self.uses = (script >= SCRIPT_SHARE * np.maximum(1, script.sum(axis=1, keepdims=True))).T

    def score(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Score of each word in each language, and its number of letters."""
        cells, starts, letters, script = word_cells(words)
        scores = np.add.reduceat(self.scores[cells], starts, axis=0)
        uses = self.uses[script]
        scores = np.where(uses | ~uses.any(axis=1, keepdims=True), scores, scores.min(axis=1, keepdims=True) - 2 * SWITCH)
        return np.where(letters[:, None] > 0, scores - scores.max(axis=1, keepdims=True), 0).astype(np.float32), letters


def best_paths(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi paths of many texts at once; ``scores`` holds their words one text after another."""
    paths = np.zeros(len(scores), np.uint8)
    order = np.argsort(-lengths, kind="stable")
    begin = (np.cumsum(lengths) - lengths)[order]
    steps = int(lengths.max(initial=0))
    live = np.searchsorted(-lengths[order], -np.arange(steps), side="left")  # texts longer than each step
    total = np.zeros((len(lengths), scores.shape[1]), np.float32)
    stays = np.ones(scores.shape, bool)
    came = np.zeros(len(scores), np.uint8)
    for t in range(steps):
        n = live[t]
        now, at = total[:n], begin[:n] + t
        best = now.argmax(axis=1)
        top = now[np.arange(n), best][:, None] - penalty
        stays[at] = now >= top
        came[at] = best
        total[:n] = np.maximum(now, top) + scores[at]
    state = total.argmax(axis=1).astype(np.uint8)
    for t in range(steps - 1, -1, -1):
        n = live[t]
        at = begin[:n] + t
        paths[at] = here = state[:n]
        state[:n] = np.where(stays[at, here], here, came[at])
    return paths


def train(rows: DataFrame, most_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit a model to ``rows`` of (id, text, lang) with a language and a text."""
    rows = rows.where("lang IS NOT NULL AND text IS NOT NULL")
    share = min(1.0, most_rows / max(1, rows.count()))
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.lit(round(share * 1_000_000)))
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(CELLS + len(SCRIPTS) + 2))
    # At most CELLS rows per language, whatever the size of the corpus.
    for r in training_counts(chosen).groupBy("lang", "cell").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[r.lang][r.cell] = r.n
    return LanguageModel(dict(counts))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", penalty: float = SWITCH) -> DataFrame:
    """(id, lang, score, spans) per row of ``docs``.

    ``spans`` lists (first word, end, language) over the words of the text;
    ``lang`` holds most letters and ``score`` is its share of them. A text that
    is NULL or has no letter is ``und`` with score 0 and no spans, as is every
    text under a model without languages.
    """
    langs = model.langs
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by CELLS and the languages

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value

        def labelled(ids: list, texts: list[np.ndarray], words: list[str]) -> pa.RecordBatch:
            lengths = np.fromiter(map(len, texts), np.int64, len(texts))
            found, shares, spans = [UNKNOWN] * len(ids), np.zeros(len(ids)), [[] for _ in ids]
            if words and langs:
                scores, letters = model.score(words)
                codes = np.concatenate(texts)
                paths = best_paths(scores[codes], lengths, penalty)
                weights, ends = letters[codes], np.cumsum(lengths)
                for i, (start, end) in enumerate(zip(ends - lengths, ends)):
                    held = np.bincount(paths[start:end], weights[start:end], len(langs)) if end > start else np.zeros(1)
                    if held.sum():
                        found[i], shares[i] = langs[held.argmax()], held.max() / held.sum()
                        cuts = np.flatnonzero(np.diff(paths[start:end])) + 1
                        spans[i] = [
                            {"start": int(a), "end": int(b), "lang": langs[paths[start + a]]}
                            for a, b in zip([0, *cuts], [*cuts, end - start])
                        ]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))
            columns = [pa.array(ids, pa.int64()), pa.array(found), pa.array(shares), pa.array(spans, kind)]
            return pa.RecordBatch.from_arrays(columns, ["id", "lang", "score", "spans"])

        def fresh() -> tuple[list, list, defaultdict, int]:
            seen: defaultdict = defaultdict()
            seen.default_factory = seen.__len__
            return [], [], seen, 0

        ids, texts, seen, held = fresh()
        for batch in batches:
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = (text.as_py() or "").lower().split()
                ids.append(i)
                texts.append(np.fromiter(map(seen.__getitem__, words), np.int32, len(words)))
                held += len(text.as_py() or "")
                if held >= BATCH_CHARS:
                    yield labelled(ids, texts, list(seen))
                    ids, texts, seen, held = fresh()
        if ids:
            yield labelled(ids, texts, list(seen))

    rows = docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].alias("text"))
    return rows.mapInArrow(run, "id bigint, lang string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>")


def held_out(id_col: str) -> Column:
    """Whether a document is kept from training, a third of all by the CRC-32 of the id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = documents(spark, folder).select("doc_id", "text", "lang")
    model = train(docs.where(~held_out("doc_id")).withColumnRenamed("doc_id", "id"))
    return identify(docs, model).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), F.col("lang").alias("lang_pred"), "score"
    )
