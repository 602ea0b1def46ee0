"""Katz backoff language model over words, with counts in partitioned tables."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.shared import written

#: Counts up to this one are discounted.
RARE = 5

BLOCK = "block long, doc_id array<long>, held_out array<boolean>, n_tokens array<int>, tokens binary, words array<binary>, trained array<int>"
WORD_ASKED = "part int, block long, at binary, words binary, trained binary"
WORD_COUNTS = "part int, block long, at binary, id binary, count binary, of_counts array<long>"
PAIR_ASKED = "part int, block long, first binary, second binary, here binary, after binary"
PAIR_COUNTS = "part int, block long, count binary, of_counts array<long>, home int, first binary, kinds binary, below binary"
WORD_WEIGHTS = "block long, at binary, id binary, count binary, shrink binary, weight binary"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def packed(x: np.ndarray, rising: bool = False) -> bytes:
    """Eight-byte numbers, compressed byte place by byte place; of ``rising`` ones the steps between them."""
    x = np.diff(x, prepend=0) if rising else x
    places = np.ascontiguousarray(x if x.dtype == "f8" else x.astype("i8")).view("u1").reshape(-1, 8).T
    return len(x).to_bytes(8, "little") + pa.compress(places.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, rising: bool = False, kind: str = "i8") -> np.ndarray:
    """The numbers in what ``packed`` returned."""
    n = int.from_bytes(data[:8], "little")
    places = np.frombuffer(pa.decompress(data[8:], decompressed_size=8 * n, codec="zstd", asbytes=True), "u1")
    x = np.ascontiguousarray(places.reshape(8, n).T).reshape(-1).view(kind)
    return np.cumsum(x) if rising else x


def table(columns: str, rows: list[dict]) -> pa.Table:
    """Rows as an Arrow table with the ``columns`` of a schema in DDL; keys that a row lacks are null."""
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    return pa.Table.from_pylist(rows, pa.schema([(n, kinds[k]) for n, k in (c.split() for c in columns.split(", "))]))


def discounts(of_counts: dict[int, int]) -> np.ndarray:
    """Good-Turing factor of each count 0..RARE+1; larger counts are trusted and have factor 1.

    ``of_counts`` says how many n-grams have each count. Where these are too few for an estimate between 0
    and 1, half an occurrence is taken off instead.
    """
    n = [0, *[of_counts.get(r, 0) for r in range(1, RARE + 2)]]
    factor = np.ones(RARE + 2)
    beyond = (RARE + 1) * n[RARE + 1] / n[1] if n[1] else 1.0
    for r in range(1, RARE + 1):
        ratio = ((r + 1) * n[r + 1] / (r * n[r]) - beyond) / (1 - beyond) if n[r] and beyond < 1 else 0.0
        factor[r] = ratio if 0 < ratio < 1 else 1 - 0.5 / r
    return factor


def pairs_in(tokens: np.ndarray, sizes: np.ndarray, words: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of a word and the one before it, numbered ``before * words + word``, and the pair at
    each token. The end of a text stands before the first word of the next."""
    before = np.r_[end, tokens[:-1]].astype("i8")
    before[np.cumsum(sizes) - sizes] = end
    return np.unique(before * words + tokens, return_inverse=True)


def token_blocks(docs: DataFrame, block_tokens: int = 1_000_000) -> DataFrame:
    """Documents in blocks of about ``block_tokens``, each with a dictionary of its own words.

    A-Z are lower-cased; tokens are the words between ASCII white space and an end, which is the empty word.
    One document in ten, by the CRC-32 of its id, is held out; ``trained`` counts a word in the others.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 32
        number: dict[bytes, int] = {}
        ids, held, sizes, parts = [], [], [], []
        done, size = 0, 0

        def block() -> pa.RecordBatch:
            tokens = np.concatenate(parts)
            trained = np.bincount(tokens[np.repeat(~np.array(held), sizes)], minlength=len(number))
            row = ([base + done], [ids], [held], [sizes], [packed(tokens)], [list(number)], [trained])
            kinds = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int32()))
            return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(row, kinds)], names=["block", "doc_id", "held_out", "n_tokens", "tokens", "words", "trained"])

        for b in batches:
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1)):
                words = [*(text.as_py() or "").encode().lower().split(), b""]
                parts.append(np.array([number.setdefault(w, len(number)) for w in words], "i4"))
                ids.append(doc_id)
                held.append(zlib.crc32(str("" if doc_id is None else doc_id).encode()) % 10 == 0)
                sizes.append(len(words))
                size += len(words)
                if size >= block_tokens:
                    yield block()
                    number, ids, held, sizes, parts, done, size = {}, [], [], [], [], done + 1, 0
        if ids:
            yield block()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(encode, BLOCK)


def runs(parts: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each value of a sorted array with the places that hold it."""
    starts = np.flatnonzero(np.diff(parts, prepend=-1))
    for a, b in zip(starts, [*starts[1:], len(parts)]):
        yield int(parts[a]), slice(a, b)


def histogram(count: np.ndarray) -> list[int]:
    """How many of the counts are 1, 2, ... RARE + 1."""
    return np.bincount(count[count <= RARE + 1], minlength=RARE + 2)[1:].tolist()


def scored(docs: DataFrame, block_tokens: int = 1_000_000) -> DataFrame:
    """Log10 probability of every whole text under a bigram model of the documents that are not held out.

    A pair of words seen in training has its Good-Turing discounted share of the first word's count. What the
    discounts leave goes to the other words in proportion to their own discounted probability, by a weight that
    makes each distribution sum to one over the vocabulary and one symbol for all unseen words.

    Documents are kept in blocks with a dictionary each. Counts are made and stored in parts, as many as the corpus
    needs for ``block_tokens`` tokens a part: each block sends every part its distinct words, later its distinct pairs,
    with their counts in the block, as packed arrays, and gets back the counts in the whole corpus. So a common word or
    pair weighs no more than a rare one. Pairs lie with their first word; those of a frequent first word are
    dealt over several parts by their second.

    Returns ``doc_id, held_out, n_tokens, n_known`` (tokens seen in training), ``train_tokens, base_score`` (of
    single words with 0.1 added to each count) and ``score``. Null texts are empty and score their end.
    """
    blocks = written(token_blocks(docs, block_tokens), "blocks")
    tokens_in_all = blocks.agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n))).first()[0] or 0
    parts = 1 + tokens_in_all // block_tokens

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
        return ({n: b.column(n)[i] for n in b.schema.names} for b in batches for i in range(len(b)))

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            words, trained = row["words"].as_py(), row["trained"].values.to_numpy()
            part = np.array([zlib.crc32(w) for w in words]) % parts
            order = np.argsort(part, kind="stable")
            asked = [
                {"part": p, "block": row["block"].as_py(), "at": packed(order[s], True), "trained": packed(trained[order[s]]), "words": pack_words([words[i] for i in order[s]])}
                for p, s in runs(part[order])
            ]
            yield from table(WORD_ASKED, asked).to_batches()

    def pack_words(words: list[bytes]) -> bytes:
        text = b" ".join(words)  # words hold no blanks
        return len(text).to_bytes(8, "little") + pa.compress(text, codec="zstd", asbytes=True)

    def count_words(asked: pa.Table) -> pa.Table:
        """Number the words of a part by falling count and answer each block."""
        number: dict[bytes, int] = {}
        rows = asked.to_pylist()
        for r in rows:
            words = pa.decompress(r["words"][8:], decompressed_size=int.from_bytes(r["words"][:8], "little"), codec="zstd", asbytes=True).split(b" ")
            r["number"] = np.array([number.setdefault(w, len(number)) for w in words])
        count = np.zeros(len(number), "i8")
        for r in rows:
            count[r["number"]] += unpacked(r["trained"])
        rank = np.empty(len(count), "i8")
        rank[np.argsort(-count, kind="stable")] = np.arange(len(count))
        ids = (rows[0]["part"] << 32) + rank
        answers = [{"part": r["part"], "block": r["block"], "at": r["at"], "id": packed(ids[r["number"]]), "count": packed(count[r["number"]])} for r in rows]
        answers[0]["of_counts"] = [int(count.sum()), int((count > 0).sum()), *histogram(count)]
        return table(WORD_COUNTS, answers)

    def summed(df: DataFrame, n: int) -> list[int]:
        return [x or 0 for x in df.agg(*[F.sum(F.col("of_counts")[i]) for i in range(n)]).first()]

    vocabulary = written(blocks.select("block", "words", "trained").mapInArrow(ask_words, WORD_ASKED).groupBy("part").applyInArrow(count_words, WORD_COUNTS), "words")
    total, distinct, *rare = summed(vocabulary, RARE + 3)
    single = discounts(dict(enumerate(rare, 1)))
    freed = sum((1 - single[r]) * r * n for r, n in enumerate(rare, 1))
    lost = freed or total / (total + 1)  # always leave room for new words
    scale = (total - lost) / max(1, total - freed)

    def alone(count: np.ndarray) -> np.ndarray:
        """Probability of single words; those never seen share one symbol."""
        known = single[np.minimum(count, RARE + 1)] * count * scale / max(total, 1)
        return np.where(count > 0, known, lost / total if total else 1.0)

    def gathered(answers: list[dict], names: dict[str, str]) -> list[np.ndarray]:
        """Columns of a block's words, put together from the answers of all parts."""
        at = np.concatenate([unpacked(a["at"], True) for a in answers])
        out = []
        for name, kind in names.items():
            column = np.empty(len(at), kind)
            column[at] = np.concatenate([unpacked(a[name], kind=kind) for a in answers])
            out.append(column)
        return out

    def block_pairs(row: dict[str, pa.Scalar], ids: np.ndarray, count: np.ndarray):
        """Tokens, distinct pairs, the pair at each token, and the pairs of known words by part, first and second word."""
        tokens, sizes = unpacked(row["tokens"].as_py()), row["n_tokens"].values.to_numpy()
        pairs, at = pairs_in(tokens, sizes, len(count), int(tokens[-1]))
        first, second = pairs // len(count), pairs % len(count)
        k = np.flatnonzero((count[first] > 0) & (count[second] > 0))
        share = ids[second[k]] % (1 + 4 * count[first[k]] // block_tokens)
        mixed = (ids[first[k]] + (share << 20)).astype("u8") * np.uint64(0x9E3779B97F4A7C15)
        part = ((mixed >> np.uint64(33)) % np.uint64(parts)).astype("i8")
        order = np.lexsort((ids[second[k]], ids[first[k]], part))
        return tokens, sizes, first, second, at, k[order], part[order]

    def ask_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            ids, count = gathered(row["answers"].as_py(), {"id": "i8", "count": "i8"})
            _, sizes, first, second, at, k, part = block_pairs(row, ids, count)
            here = np.bincount(at[np.repeat(~row["held_out"].values.to_numpy(zero_copy_only=False), sizes)], minlength=len(first))
            asked = [
                {"part": p, "block": row["block"].as_py(), "first": packed(ids[first[k[s]]], True), "second": packed(ids[second[k[s]]]), "here": packed(here[k[s]]), "after": packed(count[second[k[s]]])}
                for p, s in runs(part)
            ]
            yield from table(PAIR_ASKED, asked).to_batches()

    def count_pairs(asked: pa.Table) -> pa.Table:
        """Answer each block, and sum up for each first word the pairs by count and the probabilities of their second words."""
        rows = asked.to_pylist()
        first = np.concatenate([unpacked(r["first"], True) for r in rows])
        second, here, after = (np.concatenate([unpacked(r[c]) for r in rows]) for c in ("second", "here", "after"))
        order = np.lexsort((second, first))
        new = (np.diff(first[order], prepend=-1) != 0) | (np.diff(second[order], prepend=-1) != 0)
        starts = np.flatnonzero(new)
        count = np.add.reduceat(here[order], starts)
        every = np.empty(len(order), "i8")
        every[order] = count[np.cumsum(new) - 1]
        ends = np.cumsum([int.from_bytes(r["here"][:8], "little") for r in rows])
        answers = [{"part": r["part"], "block": r["block"], "count": packed(c)} for r, c in zip(rows, np.split(every, ends[:-1]))]
        answers[0]["of_counts"] = histogram(count)

        seen = count > 0
        count, first, after = count[seen], first[order[starts[seen]]], after[order[starts[seen]]]
        words, at = np.unique(first, return_inverse=True)
        kinds = [np.bincount(at, count == r, minlength=len(words)) for r in range(1, RARE + 1)]
        kinds = np.stack([*kinds, np.bincount(at, count * (count > RARE), minlength=len(words))]).astype("i8")
        below = np.bincount(at, alone(after), minlength=len(words)).astype("f8")
        contexts = [{"home": h, "first": packed(words[s], True), "kinds": packed(kinds[:, s].reshape(-1)), "below": packed(below[s])} for h, s in runs(words >> 32)]
        return table(PAIR_COUNTS, answers + contexts)

    by_block = vocabulary.groupBy("block").agg(F.collect_list(F.struct("at", "id", "count")).alias("answers"))
    texts = blocks.drop("words", "trained")
    pairs = written(texts.join(by_block, "block").mapInArrow(ask_pairs, PAIR_ASKED).groupBy("part").applyInArrow(count_pairs, PAIR_COUNTS), "pairs")
    double = discounts(dict(enumerate(summed(pairs, RARE + 1), 1)))

    def weigh(words: pa.Table, contexts: pa.Table) -> pa.Table:
        """Backoff weights of a part's words, for each block that has them."""
        rows = contexts.to_pylist()
        first = np.concatenate([np.empty(0, "i8"), *(unpacked(r["first"], True) for r in rows)])
        kinds = np.concatenate([np.empty((RARE + 1, 0)), *(unpacked(r["kinds"]).reshape(RARE + 1, -1) for r in rows)], axis=1)
        below = np.concatenate([np.empty(0), *(unpacked(r["below"], kind="f8") for r in rows)])
        known, at = np.unique(first, return_inverse=True)
        *few, many, below = (np.bincount(at, x, minlength=len(known)) for x in [*kinds, below])
        held = many + sum(r * double[r] * n for r, n in enumerate(few, 1))
        whole = many + sum(r * n for r, n in enumerate(few, 1))
        # If nothing was discounted after a word, room is made for one more occurrence.
        shrink = np.where(held < whole, 1.0, whole / (whole + 1))
        weight = (1 - held * shrink / whole) / (1 - below)
        known, shrink, weight = np.r_[known, -1], np.r_[shrink, 1.0], np.r_[weight, 1.0]
        answers = []
        for r in words.to_pylist():
            ids = unpacked(r["id"])
            place = np.searchsorted(known[:-1], ids)
            place[known[place] != ids] = len(known) - 1
            answers.append({"block": r["block"], "at": r["at"], "id": r["id"], "count": r["count"], "shrink": packed(shrink[place]), "weight": packed(weight[place])})
        return table(WORD_WEIGHTS, answers)

    contexts = pairs.filter("home is not null").select("home", "first", "kinds", "below")
    weights = vocabulary.drop("of_counts").groupBy("part").cogroup(contexts.groupBy("home")).applyInArrow(weigh, WORD_WEIGHTS)
    weights = weights.groupBy("block").agg(F.collect_list(F.struct("at", "id", "count", "shrink", "weight")).alias("answers"))
    found = pairs.filter("block is not null").groupBy("block").agg(F.collect_list(F.struct("part", "count")).alias("pairs"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            ids, count, shrink, weight = gathered(row["answers"].as_py(), {"id": "i8", "count": "i8", "shrink": "f8", "weight": "f8"})
            tokens, sizes, first, second, at, k, _ = block_pairs(row, ids, count)
            together = np.zeros(len(first), "i8")
            if len(k):
                together[k] = np.concatenate([unpacked(a["count"]) for a in sorted(row["pairs"].as_py(), key=lambda a: a["part"])])
            direct = double[np.minimum(together, RARE + 1)] * together * shrink[first] / np.maximum(count[first], 1)
            p = np.log10(np.where(together > 0, direct, weight[first] * alone(count[second])))
            base = np.log10((count + 0.1) / (total + 0.1 * (distinct + 1)))
            starts = np.cumsum(sizes) - sizes
            sums = [np.add.reduceat(x, starts) for x in ((count > 0).astype("i8")[tokens], base[tokens], p[at])]
            columns = [row["doc_id"].values, row["held_out"].values, pa.array(sizes, pa.int64()), *map(pa.array, sums)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    return texts.join(weights, "block").join(found, "block", "left").mapInArrow(score, SCORES).withColumn("train_tokens", F.lit(total).cast("long"))
