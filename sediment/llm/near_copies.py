"""Near-duplicate documents by SimHash fingerprints searched with BK-trees.

A fingerprint holds, per bit, what more than half of a text's shingle hashes
say. Fingerprints a few bits apart are linked, and linked documents form a
group. The trees are sharded: fingerprints within ``radius`` bits agree in
whole blocks of bits, so each shard's tree holds only the fingerprints that
share such blocks. Shards are shuffled to tasks, not broadcast, because they
grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.llm.common import attach, components, documents, stored

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# Hashes whose bits are counted at once.
CHUNK = 1 << 16


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of UTF-8 text: A-Z in lower case, split at white space.

    A text of fewer words than a shingle is one shingle; without words the
    fingerprint is 0. A bit is set when over half of the shingles set it.
    """
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    count = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, CHUNK):
        part = hashes[start : start + CHUNK].astype("<u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fp) per row of ``docs``; ``fp`` holds the 64 bits as a BIGINT."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((simhash(t, shingle_words) for t in batch.column(1).to_pylist()), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fp"])

    rows = docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].cast("binary").alias("text"))
    return rows.mapInArrow(run, "id bigint, fp bigint")


class BKTree:
    """A metric tree: each child hangs at its Hamming distance to its parent."""

    def __init__(self, value: int):
        self.root = (value, {})

    def search(self, value: int, radius: int) -> list[int]:
        """Values at most ``radius`` bits away, following only edges that can lead to one."""
        found, open_nodes = [], [self.root]
        while open_nodes:
            here, children = open_nodes.pop()
            distance = (value ^ here).bit_count()
            if distance <= radius:
                found.append(here)
            for edge in range(distance - radius, distance + radius + 1):
                if edge in children:
                    open_nodes.append(children[edge])
        return found

    def add(self, value: int) -> None:
        here, children = self.root
        while distance := (value ^ here).bit_count():
            if distance not in children:
                children[distance] = (value, {})
                return
            here, children = children[distance]


def spanning_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links within ``radius`` that connect what is connected, without cycles."""
    tree, parent, links = BKTree(values[0]), {values[0]: values[0]}, []

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for value in values[1:]:
        if value in parent:
            continue
        parent[value] = value
        for near in tree.search(value, radius):
            a, b = top(value), top(near)
            if a != b:
                parent[a] = b
                links.append((value, near))
        tree.add(value)
    return links


def close_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` within ``radius`` bits.

    The 64 bits fall into ``radius + 2`` blocks. Two fingerprints within
    ``radius`` bits agree in at least two whole blocks, so they meet in the
    shard of some pair of blocks.
    """
    edges = [round(64 * i / (radius + 2)) for i in range(radius + 3)]
    blocks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    masks = [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(blocks, 2)]
    shards = F.array(*[F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m).cast("bigint"))) for i, m in enumerate(masks)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_shard, held = np.empty(0, np.int64), np.empty(0, np.int64)

        def linked(shard: np.ndarray, fp: np.ndarray) -> pa.RecordBatch:
            cuts = np.flatnonzero(np.diff(shard)) + 1
            starts, ends = np.append(0, cuts), np.append(cuts, len(shard))
            links = []
            for i in np.flatnonzero(ends - starts > 1):
                links += spanning_links(fp[starts[i] : ends[i]].view(np.uint64).tolist(), radius)
            pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            shard = np.append(held_shard, batch.column(0).to_numpy())
            fp = np.append(held, batch.column(1).to_numpy())
            if not len(shard):
                continue
            last = int(np.searchsorted(shard, shard[-1]))  # the last shard may go on in the next batch
            if last:
                yield linked(shard[:last], fp[:last])
            held_shard, held = shard[last:], fp[last:]
        if len(held):
            yield linked(held_shard, held)

    sharded = prints.select(F.explode(shards).alias("shard"), "fp").repartition("shard").sortWithinPartitions("shard")
    return sharded.mapInArrow(run, "a bigint, b bigint").distinct()


def near_copy_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """(id, fp, component_id) per row: the smallest id reachable over links.

    NULL and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows give repeated results. Each distinct fingerprint is searched
    once, however many documents share it.
    """
    rows = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    prints = stored(rows.groupBy("fp").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")), "prints")
    nodes = components(close_links(prints, radius)).withColumnRenamed("node", "fp")
    linked = stored(nodes.join(prints, "fp"), "linked")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    smallest = linked.join(stored(smallest, "smallest"), "root").select("fp", "component_id")
    groups = prints.join(smallest, "fp", "left").select("fp", "n", F.coalesce("component_id", "first_id").alias("component_id"))
    return attach(rows, stored(groups, "groups"), "fp", "n", rows.count()).select("id", "fp", "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` with one document per group: that of the smallest id.

    Rows with a NULL id cannot be told apart and stay; repeated rows count once.
    """
    groups = near_copy_groups(docs, id_col, text_col, **settings)
    dropped = groups.where("id <> component_id").select(F.col("id").alias(id_col)).distinct()
    return docs.join(dropped, id_col, "left_anti").select(docs.columns).dropDuplicates([id_col, text_col])


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its fingerprint and the smallest id of its group."""
    groups = near_copy_groups(documents(spark, folder))
    return groups.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
