"""Pack tokenised documents into training sequences by best-fit decreasing."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"
PACKED = PIECES + ", sequence_id long, offset long"

#: Words whose ids a Python worker remembers. When there are as many, only those used again since stay known.
REMEMBERED = 250_000

#: How the tokenizer splits words of printable ASCII in lower case.
PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")


@cache
def byte_letters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it is visible, else the next free one from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in visible)}


class _WordIds(dict):
    """Token ids, as bytes, of texts without a space or line feed; computed on first use."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.before: dict[str, bytes] = {}

    def of_model(self, word: str) -> bytes:
        return array("I", [t.id for t in self.model.tokenize(word)]).tobytes()

    def split(self, word: str) -> bytes:
        """Ids of a new word. Only the model is asked where the tokenizer would do no more than lower the case and split."""
        if word[-1] in ".," and word[:-1].isalpha():
            return self[word[:-1]] + self[word[-1]]
        if word.isalpha() and max(word) < "\u0180" and (low := word.lower()).isalpha():  # Latin letters that need no normalising
            if low != word:
                return self[low]
            return self.of_model(word if word.isascii() else word.encode().decode("latin-1").translate(byte_letters()))
        if word.isascii() and word.isprintable() and "<|" not in word:
            parts = PARTS.findall(word.lower())
            return self.of_model(word) if parts == [word] else b"".join([self[p] for p in parts])
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.before.get(word)
        if ids is None:
            ids = self.split(word)
        if len(word) <= 64:
            if len(self) > REMEMBERED:
                self.before = dict(self)
                self.clear()
                self[""] = b""
            self[word] = ids
        return ids


def _word_ids(path: str) -> _WordIds:
    """The tokenizer of this worker process, kept with its library for the tasks that follow."""
    import tokenizers

    path, kept = os.path.expandvars(path), tokenizers.__dict__.setdefault("_ids_by_word", {})
    if path not in kept:
        kept[path] = _WordIds(path)
    return kept[path]


def token_pieces(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Token ids of every whole text, cut into full windows and one remainder.

    ``tokenizer`` is a tokenizers JSON file on every worker (environment variables are expanded
    there) that splits at white space, so that ids can be looked up word by word. ``end_id`` ends
    every document; a null text is an empty one. Returns ``doc_id, start, length, doc_tokens, ids``,
    the ids as little-endian unsigned 32-bit numbers.
    """
    end = array("I", [end_id]).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows):
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.binary()])], names=["doc_id", "start", "length", "doc_tokens", "ids"]
            )

        for part in batches:
            rows, held = [], 0
            known = _word_ids(tokenizer)
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                words = (text.as_py() or "").replace("\n", " ").split(" ")
                ids = b"".join(map(known.__getitem__, words)) + end
                n = len(ids) // 4
                rows += [(doc_id, s, min(window, n - s), n, ids[4 * s : 4 * (s + window)]) for s in range(0, n, window)]
                held += len(ids)
                if held > 16e6:
                    yield batch(rows)
                    rows, held = [], 0
            if rows:
                yield batch(rows)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(cut, PIECES)


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of every length, the longest placed first.

    The leaves of a segment tree stand for the remaining capacities 0..window and count the open
    windows that have just so much room. The leftmost filled leaf at or right of a length is the
    tightest window it fits into; a new window is opened if there is none.
    """
    leaves = 1 << window.bit_length()
    filled = [0] * (2 * leaves)
    open_at: list[list[int]] = [[] for _ in range(window + 1)]
    where, offset, used = np.zeros(len(lengths), "i8"), np.zeros(len(lengths), "i8"), 0

    def count(leaf: int, by: int) -> None:
        leaf += leaves
        while leaf:
            filled[leaf] += by
            leaf >>= 1

    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        at = need + leaves
        if not filled[at]:
            while at > 1 and (at & 1 or not filled[at + 1]):  # up to the first filled subtree on the right
                at >>= 1
            if at > 1:
                at += 1
                while at < leaves:
                    at = 2 * at + (not filled[2 * at])
        if at > 1:
            room = at - leaves
            number = open_at[room].pop()
            count(room, -1)
        else:
            room, number, used = window, used, used + 1
        where[i], offset[i] = number, window - room
        if room > need:
            open_at[room - need].append(number)
            count(room - need, 1)
    return where, offset


def packed(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1, group_bytes: int = 32_000_000) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens with little padding.

    Full windows of overlong documents make sequences of their own; every remainder goes, longest
    first, into the tightest window with room. Pieces are dealt at random into groups of about
    ``group_bytes`` of text, each packed by one task: a group fills thousands of windows, so the few
    that stay open at its end hardly count. Returns the columns of ``token_pieces`` with
    ``sequence_id`` (unique over all groups) and ``offset``. No documents give no rows; a document
    without text holds only its end id.
    """
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    groups = int(size // group_bytes) + 1

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        order = table.select(["length", "doc_id", "start"]).to_pandas().sort_values(["doc_id", "start"]).index.to_numpy()
        lengths = table.column("length").to_numpy()
        where, offset = np.empty(len(order), "i8"), np.empty(len(order), "i8")
        where[order], offset[order] = best_fit_decreasing(lengths[order], window)
        table = table.drop_columns(["_group"])
        return table.append_column("sequence_id", pa.array((key[0].as_py() << 32) + where)).append_column("offset", pa.array(offset))

    pieces = token_pieces(docs, tokenizer, window, end_id)
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    return grouped.groupBy("_group").applyInArrow(pack, PACKED)
