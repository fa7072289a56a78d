"""BPE encoding and decoding over tables of distinct words.

Most of a corpus repeats few words. Each partition splits its texts at white
space, encodes each distinct word once, and joins the ids back by position;
decoding looks up the piece of each id.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sediment.llm.common import documents

# Distinct words in each half of the table that a task remembers, some 500 bytes a word.
HALF_TABLE = 200_000
# Words encoded in one call, whose full results take much more room than what is kept of them.
CALL_WORDS = 4096
# Characters of text whose results are sent on together.
BATCH_CHARS = 1 << 20


class WordTable:
    """Ids and pieces of distinct words, as text, for one tokenizer.

    Splitting at ASCII white space first is exact for tokenizers that drop
    white space, since no token then spans it.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pieces = {i: piece for piece, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        self.numbers = {i: str(i) for i in self.pieces}
        self.words: dict[bytes, tuple[int, str, str]] = {}
        self.earlier: dict[bytes, tuple[int, str, str]] = {}

    def learn(self, words: set[bytes]) -> None:
        """Have all ``words`` in the table. Once it is full, those not met lately leave it."""
        new = words.difference(self.words)
        if len(self.words) + len(new) > HALF_TABLE:
            self.earlier, self.words, new = self.words, {}, words
        known = new.intersection(self.earlier)
        self.words.update((word, self.earlier[word]) for word in known)
        new = list(new.difference(known))
        for at in range(0, len(new), CALL_WORDS):
            part = new[at : at + CALL_WORDS]
            encoded = self.tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            for word, found in zip(part, encoded):
                ids = found.ids
                self.words[word] = len(ids), " ".join(map(self.numbers.__getitem__, ids)), " ".join(map(self.pieces.__getitem__, ids))

    def encode(self, words: list[bytes]) -> tuple[int, str, str]:
        """Token count, ids and decoded text of a text given as its words."""
        found = [x for x in map(self.words.__getitem__, words) if x[0]]
        if not found:
            return 0, "", ""
        counts, ids, pieces = zip(*found)
        return sum(counts), " ".join(ids), " ".join(pieces)


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, ids, decoded) per row of ``docs``.

    ``ids`` are decimal, joined by blanks; ``decoded`` is the text they decode
    to. ``tokenizer`` is the path of a tokenizer file on every executor. NULL
    and empty texts have no tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        table = WordTable(tokenizer)

        def encoded(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
            table.learn(set().union(*texts))
            columns = zip(*map(table.encode, texts))
            kinds = (pa.int64(), pa.string(), pa.string())
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["id", "n_tokens", "ids", "decoded"]
            )

        ids, texts, held = [], [], 0
        for batch in batches:
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or b""
                ids.append(i)
                texts.append(text.split())
                held += len(text)
                if held >= BATCH_CHARS:
                    yield encoded(ids, texts)
                    ids, texts, held = [], [], 0
        if ids:
            yield encoded(ids, texts)

    rows = docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].cast("binary").alias("text"))
    return rows.mapInArrow(run, "id bigint, n_tokens bigint, ids string, decoded string")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document the token count and digests of its ids and decoded text."""
    encoded = encode_documents(docs, tokenizer)
    return encoded.select(
        F.col("id").alias("doc_id"),
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with the word-level BPE vocabulary and decoded again."""
    return token_digests(documents(spark, folder), tokenizer_file())
