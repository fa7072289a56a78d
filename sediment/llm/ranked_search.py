"""Ranked full-text search for many short queries at once.

Each document keeps only the terms that some query asks for, rarest first, so
that documents with the same rare terms share a path of a tree. Every subtree
knows the largest frequency of each term and the smallest length penalty below
it. A depth-first walk enters a subtree only for the queries whose best results
so far it could still beat.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sediment.llm.common import documents, stored

# Everything in ASCII but letters and digits separates terms; A-Z become lower case.
TERMS = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))
BEST = 10
# Queries searched in one pass over the documents, and the terms they hold together.
BLOCK_QUERIES = 256
BLOCK_TERMS = 1 << 14
# Documents below which a subtree is not split further.
LEAF = 64


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(TERMS).split()


def query_blocks(queries: DataFrame) -> Iterator[list[tuple]]:
    """Distinct (id, terms) of the queries, a bounded number at a time."""
    block, held = [], 0
    for query, text in queries.distinct().toLocalIterator():
        found = terms(text)
        if block and (len(block) == BLOCK_QUERIES or held + len(found) > BLOCK_TERMS):
            yield block
            block, held = [], 0
        if found:
            block.append((query, found))
            held += len(found)
    if block:
        yield block


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(id, length, terms, counts) of each document with a term; ``terms`` holds those of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lengths, held, counts, ends = [], [], [], [], [0]
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if found := terms(text.as_py()):
                    wanted = {vocabulary[t]: n for t, n in Counter(found).items() if t in vocabulary}
                    ids.append(i)
                    lengths.append(len(found))
                    held += wanted.keys()
                    counts += wanted.values()
                    ends.append(len(held))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (held, counts)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), *lists], ["id", "length", "terms", "counts"])

    return docs.mapInArrow(run, "id bigint, length bigint, terms array<int>, counts array<int>")


def gain(tf: np.ndarray, penalty: np.ndarray | int) -> np.ndarray:
    """What a term adds per unit of weight; rises with its count and falls with the length penalty."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * penalty)


class DocumentTree:
    """Documents sorted by their terms; a node is a range of them that shares a path.

    ``nodes`` holds (first, end, children, gains), each after its children;
    ``gains`` bounds what every term can add to a document of the range.
    """

    def __init__(self, starts: np.ndarray, term: np.ndarray, tf: np.ndarray, penalty: np.ndarray, width: int):
        """Document i has the rising ``term`` numbers and counts from ``starts[i]`` to ``starts[i + 1]``."""
        paths = term.astype(">u4").tobytes()
        path = [paths[4 * a : 4 * b] for a, b in zip(starts, starts[1:])]
        self.order = sorted(range(len(path)), key=path.__getitem__)
        self.path = [path[i] for i in self.order]
        self.starts, self.term, self.tf, self.penalty, self.width = starts, term, tf, penalty, width
        self.nodes: list[tuple[int, int, list[int], np.ndarray]] = []
        self.peaks: list[tuple[np.ndarray, int]] = []
        todo, done = [(0, len(path), None)] if path else [], []
        while todo:  # children are finished before their parent
            first, end, parts = todo.pop()
            if parts is None and end - first > LEAF:
                parts = self.split(first, end)
                todo += [(first, end, parts), *((a, b, None) for a, b in parts)]
                continue
            children = [done.pop() for _ in parts or ()]
            done.append(self.add(first, end, children))

    def split(self, first: int, end: int) -> list[tuple[int, int]]:
        """The range cut where documents leave the path they share, small branches taken together."""
        a, b = self.path[first], self.path[end - 1]
        shared = next((i for i in range(0, min(len(a), len(b)), 4) if a[i : i + 4] != b[i : i + 4]), min(len(a), len(b)))
        if a == b:
            return [(i, min(end, i + LEAF)) for i in range(first, end, LEAF)]
        steps = [self.path[i][shared : shared + 4] for i in range(first, end)]
        cuts = [first, *(first + i for i in range(1, end - first) if steps[i] != steps[i - 1]), end]
        parts = [(cuts[0], cuts[1])]
        for start, stop in zip(cuts[1:], cuts[2:]):
            if stop - parts[-1][0] <= LEAF:
                parts[-1] = parts[-1][0], stop
            else:
                parts.append((start, stop))
        return parts

    def add(self, first: int, end: int, children: list[int]) -> int:
        if children:
            most = np.maximum.reduce([self.peaks[c][0] for c in children])
            least = min(self.peaks[c][1] for c in children)
        else:
            most, own = np.zeros(self.width, np.int64), self.order[first:end]
            for i in own:
                at = slice(self.starts[i], self.starts[i + 1])
                most[self.term[at]] = np.maximum(most[self.term[at]], self.tf[at])
            least = min(int(self.penalty[i]) for i in own)
        self.nodes.append((first, end, children, gain(most, least).astype(np.float64)))
        self.peaks.append((most, least))
        return len(self.nodes) - 1

    def scores(self, first: int, end: int, weights: np.ndarray) -> tuple[list[int], np.ndarray]:
        """Exact scores of a range's documents, one column per row of ``weights``."""
        own = self.order[first:end]
        gains = np.zeros((len(own), self.width))
        for row, i in enumerate(own):
            at = slice(self.starts[i], self.starts[i + 1])
            gains[row, self.term[at]] = gain(self.tf[at], int(self.penalty[i]))
        held = gains.any(axis=0)
        return own, gains[:, held] @ weights[:, held].T


class BestResults:
    """The best documents of each query among all trees walked so far."""

    def __init__(self, weights: np.ndarray, best: int):
        # Whole numbers below 2 ** 53, so that sums of products are exact.
        self.weights, self.best = weights, best
        self.found: list[list[tuple]] = [[] for _ in weights]
        self.least = np.ones(len(weights))

    def walk(self, tree: DocumentTree, ids: list) -> None:
        todo = [(len(tree.nodes) - 1, np.arange(len(self.weights)))] if tree.nodes else []
        while todo:
            node, queries = todo.pop()
            first, end, children, gains = tree.nodes[node]
            # An equal score can still win by its id.
            queries = queries[(self.weights @ gains)[queries] >= self.least[queries]]
            if not len(queries):
                continue
            if children:
                todo += [(c, queries) for c in children]
                continue
            own, scores = tree.scores(first, end, self.weights[queries])
            for q, of_query in zip(queries, scores.T):
                better = np.flatnonzero(of_query >= self.least[q])
                if len(better):
                    found = self.found[q] + [(-int(of_query[i]), ids[own[i]] is None, ids[own[i]]) for i in better]
                    self.found[q] = found = sorted(found)[: self.best]
                    if len(found) == self.best:
                        self.least[q] = -found[-1][0]


def search_block(docs: DataFrame, block: list[tuple], best: int) -> DataFrame:
    """(query, id, score): of each task's documents the best for every query of a block, by its place there."""
    vocabulary = {t: i for i, t in enumerate(sorted({t for _, found in block for t in found}))}
    vectors = stored(term_vectors(docs, vocabulary), "term-vectors")
    total, length = vectors.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    # At most one row per term of the block.
    held = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator())
    df = [held.get(i, 0) for i in range(len(vocabulary))]
    weight = [math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in df]
    place = np.empty(len(df), np.int64)  # rarest first
    place[np.argsort(df, kind="stable")] = np.arange(len(df))
    weights = np.zeros((len(block), len(df)))
    for q, (_, found) in enumerate(block):
        for t in found:
            weights[q, place[vocabulary[t]]] += weight[vocabulary[t]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = BestResults(weights, best)
        for batch in batches:
            ids, lengths, held, counts = batch.columns
            starts = np.array(list(accumulate(map(len, held.to_numpy(zero_copy_only=False)), initial=0)), np.int64)
            term = place[held.flatten().to_numpy()]
            order = np.lexsort((term, np.repeat(np.arange(len(ids)), np.diff(starts))))
            penalty = np.array([25 + 75 * n * total // length for n in lengths.to_pylist()], np.int64)
            tf = counts.flatten().to_numpy()[order].astype(np.int64)
            results.walk(DocumentTree(starts, term[order], tf, penalty, len(df)), ids.to_pylist())
        rows = [(q, i, -score) for q, found in enumerate(results.found) for score, _, i in found]
        columns = zip(*rows) if rows else [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "id", "score"])

    return vectors.mapInArrow(run, "query bigint, id bigint, score bigint")


def best_documents(
    docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    query_id: str = "item_id", query_text: str = "text", best: int = BEST,
) -> DataFrame:
    """(query_id, rank, id, score): the ``best`` documents with a score above 0 for each query.

    Equal scores rank by rising id, a NULL id last; repeated documents rank
    once each. Texts that are NULL or hold no term are never found and find
    nothing. A query's repeated rows count once; if one id has several texts,
    each is ranked on its own. Empty tables give an empty result.

    The documents are read once per block of queries. Only the terms of a
    block, its weights and each task's best results leave a task.
    """
    spark = docs.sparkSession
    rows = docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].alias("text"))
    asked = queries.select(queries[query_id].cast("bigint").alias("query"), queries[query_text].alias("text"))
    ranked = spark.createDataFrame([], f"{query_id} bigint, rank int, id bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    for block in query_blocks(asked):
        names = spark.createDataFrame([(i, query) for i, (query, _) in enumerate(block)], f"query bigint, {query_id} bigint")
        found = search_block(rows, block, best).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        ranked = ranked.union(found.join(F.broadcast(names), "query").select(query_id, "rank", "id", "score"))
    return ranked


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """For every benchmark item the ten documents that match its words best."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return best_documents(documents(spark, folder), items).withColumnRenamed("id", "doc_id")
