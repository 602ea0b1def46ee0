"""SimHash near-duplicates: fingerprints of word shingles, linked through BK-trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.shared import Forest, components, tiled, written

#: Query-node pairs that a search looks at in one step.
STEP = 1_000_000


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, as a signed number.

    A-Z are lower-cased, words end at ASCII white space. Every shingle, repeats included, votes with
    its XXH64 (seed 42); a bit is set if more than half the hashes have it. A text of fewer words than
    a shingle is one shingle; one without words (or null) has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        hashes = [xxh64_intdigest(b" ".join(words), 42)]
    else:
        joined, ends, at = b" ".join(words), [], -1
        for w in words:
            at += len(w) + 1
            ends.append(at)
        starts = [0, *[e + 1 for e in ends[:-shingle]]]
        hashes = [xxh64_intdigest(joined[s:e], 42) for s, e in zip(starts, ends[shingle - 1 :])]
    votes, n = np.zeros(64, "i8"), len(hashes)
    for i in range(0, n, 100_000):
        bits = np.unpackbits(np.array(hashes[i : i + 100_000], dtype=">u8").view("u1")).reshape(-1, 64)
        votes += bits.sum(axis=0, dtype="i8")
    return int(np.packbits(2 * votes > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (long) of every whole text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            marks = pa.array([fingerprint(t.as_py(), shingle) for t in b.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([b.column(0), marks], names=["doc_id", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(sign, "doc_id long, fingerprint long")


class BKTrees:
    """One BK-tree for each shard: a child hangs on the edge numbered by its distance to the parent."""

    def __init__(self, values: np.ndarray, shard: np.ndarray):
        self.values = values
        self.roots: dict[int, int] = {}
        edges, children = [], []
        items, place = np.arange(len(values)), shard.astype("i8")
        level = 0
        while len(items):  # at each free place the first item settles; the others go on to its children
            places, first, at = np.unique(place, return_index=True, return_inverse=True)
            settled = items[first]
            if level:
                edges.append(places)
                children.append(settled)
            else:
                self.shards, self.root = places, settled
            rest = np.ones(len(items), bool)
            rest[first] = False
            parent = settled[at[rest]]
            items = items[rest]
            place = parent * 65 + np.bitwise_count(values[items] ^ values[parent])
            level += 1
        edge = np.concatenate(edges) if edges else np.zeros(0, "i8")
        child = np.concatenate(children) if children else np.zeros(0, "i8")
        order = np.argsort(edge)
        self.edge, self.child = edge[order], child[order]

    def within(self, queries: np.ndarray, shard: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query number, item number) at most ``radius`` apart, in arrays of bounded size."""
        at = np.searchsorted(self.shards, shard)
        known = at < len(self.shards)
        known[known] = self.shards[at[known]] == shard[known]
        todo = [(np.flatnonzero(known), self.root[at[known]])]
        while todo:
            query, node = todo.pop()
            if len(query) > STEP:
                half = len(query) // 2
                todo += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            far = np.bitwise_count(queries[query] ^ self.values[node]).astype("i8")
            near = far <= radius
            if near.any():
                yield query[near], node[near]
            low = np.searchsorted(self.edge, node * 65 + np.maximum(far - radius, 0), "left")
            high = np.searchsorted(self.edge, node * 65 + np.minimum(far + radius, 64), "right")
            n = high - low
            if total := int(n.sum()):
                first = np.repeat(low - (np.cumsum(n) - n), n)
                todo.append((np.repeat(query, n), self.child[first + np.arange(total)]))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, tile_rows: int = 20_000) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most ``max_bits`` bits.

    Equal fingerprints collapse first. Two that differ in ``max_bits`` bits agree in at least one of
    ``max_bits + 1`` slices of the 64 bits, so each is sent to one shard for each slice and its value;
    there a BK-tree finds the links. A shard beyond ``tile_rows`` is split into tiles, every pair of
    which meets in some task. Tasks hand on spanning links only, never all pairs of a group.

    Returns ``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the smallest doc_id that can
    be reached over links. Texts without words share fingerprint 0 and are linked like any other.
    """
    signed = written(fingerprints(docs, shingle), "fingerprints")
    marks = written(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "marks")
    cuts = [round(64 * i / (max_bits + 1)) for i in range(max_bits + 2)]
    slices = F.array(
        *[F.struct(F.lit(i).alias("s"), F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - b), 64 - b + a).alias("v")) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    )
    shards = marks.select("fingerprint", F.explode(slices).alias("k")).select("fingerprint", F.xxhash64("k.s", "k.v").alias("shard"))
    tasks = int(marks.count() * (max_bits + 1) // (5 * tile_rows)) + 1

    def link(table: pa.Table) -> pa.Table:
        shard, tile, left, right, mark = (table.column(c).to_numpy() for c in ("shard", "tile", "left", "right", "fingerprint"))
        _, pair = np.unique(np.stack([shard, left, right]), axis=1, return_inverse=True)
        distinct, number = np.unique(mark, return_inverse=True)
        sets, bits = Forest(len(distinct)), mark.view("u8")
        in_tree, asks = tile == left, tile == right
        trees = BKTrees(bits[in_tree], pair[in_tree])
        nodes, queries = number[in_tree], number[asks]
        for q, node in trees.within(bits[asks], pair[asks], max_bits):
            sets.link(queries[q], nodes[node])
        a, b = sets.edges()
        return pa.table({"a": distinct[a], "b": distinct[b]})

    dealt = tiled(shards, "shard", "fingerprint", tile_rows).withColumn("_task", F.pmod(F.xxhash64("shard", "left", "right"), F.lit(tasks)))
    links = dealt.groupBy("_task").applyInArrow(link, "a long, b long")
    reached = marks.join(components(links).withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    least = reached.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_mark = reached.join(least, "component").select("fingerprint", "component_id")
    return signed.join(by_mark, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep the document with the smallest doc_id of every group; all columns stay as they are.

    Rows that share a doc_id stay or go together; rows without one stay.
    """
    groups = near_duplicates(docs, shingle, max_bits)
    gone = groups.filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti")
