"""Lines that repeat, exactly or but for a few edits, found by a segment-partition edit join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.shared import tiled, written

#: Words of 64 bits in the bitmap that tells tasks which lines are wanted (2 MB, whatever the input).
BITMAP_WORDS = 1 << 18

#: Lines that a task remembers, to hand on each only once; then it starts afresh.
REMEMBERED = 500_000


def edits_within(a: bytes, b: bytes, most: int) -> bool:
    """Whether at most ``most`` insertions, deletions and replacements turn ``a`` into ``b``.

    Common ends are cut off first. Then a band of 2 * most + 1 cells moves along the diagonal of the distance
    matrix; its differences from cell to cell are the bits of two numbers, so a column takes a few operations.
    """
    if abs(len(a) - len(b)) > most:
        return False
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    a, b = a[low:], b[low:]
    tail = 0
    while tail < min(len(a), len(b)) and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    a, b = a[: len(a) - tail], b[: len(b) - tail]
    if min(len(a), len(b)) == 0:
        return max(len(a), len(b)) <= most
    band = (1 << (2 * most + 1)) - 1
    where: dict[int, int] = {}
    for i, c in enumerate(a):
        where[c] = where.get(c, 0) | 1 << (i + most)
    rise, fall = band & ~((1 << most) - 1), 0  # rows from the first on grow by one each in the column before the first
    end = len(a) - len(b)  # the diagonal of the last cell
    distance = abs(end)
    for j, c in enumerate(b):
        same = where.get(c, 0) >> j & band
        level = (((same & rise) + rise) ^ rise | same | fall) & band
        right = fall | band & ~(level | rise)
        left = level & rise
        if j + end >= 0 and not level >> (end + most) & 1:
            distance += 1
            if distance > most:
                return False
        below = level >> 1
        rise, fall = left | band & ~(below | right), below & right
    return True


def segments(length: int, parts: int) -> list[tuple[int, int]]:
    """Start and length of ``parts`` nearly equal segments."""
    short, longer = divmod(length, parts)
    sizes = [short + (i >= parts - longer) for i in range(parts)]
    return [(sum(sizes[:i]), n) for i, n in enumerate(sizes)]


def probes(length: int, edits: int) -> list[tuple[int, int, int, bool]]:
    """Substrings by which a line of this length is found: start, end, seed and whether it is its own segment.

    A line within ``edits`` of a shorter or equal one contains at least one of its ``edits + 1`` segments,
    near the place it has there. How far it can have moved follows from the edits left on either side.
    """
    found = []
    for less in range(min(edits, length - 1) + 1):
        for i, (start, size) in enumerate(segments(length - less, edits + 1)):
            left, right = i, edits - i
            for at in range(max(start - left, start + less - right, 0), min(start + left, start + less + right, length - size) + 1):
                found.append((at, at + size, (length - less) * (edits + 1) + i, less == 0 and at == start))
    return found


def line_key(line: bytes) -> int:
    """An even 63-bit key of a line; the last bit is free."""
    from xxhash import xxh64_intdigest

    return (xxh64_intdigest(line) >> 2) << 1


def pieces(batches: Iterator[pa.RecordBatch], size: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The rows in batches of about ``size`` bytes of text, so that what is derived from one stays small."""
    for b in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(b.column(1)), 0).to_numpy(zero_copy_only=False).astype("i8"))
        start = 0
        while start < len(b):
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size, "right")))
            yield b.slice(start, stop - start)
            start = stop


def _lines(part: pa.RecordBatch, least: int) -> Iterator[tuple[int, int, bytes]]:
    for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
        if doc_id is not None:
            for n, line in enumerate((text.as_py() or "").encode().split(b"\n")):
                line = line.strip()
                if len(line) >= least:
                    yield doc_id, n, line


def passages(lines: list[tuple[int, bytes]], least: int) -> Iterator[tuple[int, int, int, int]]:
    """The shortest passages of ``least`` bytes that start or end at each shorter line of a document.

    ``lines`` are its numbered lines without the blank ones. Yields a mark of the passage's short lines, half
    the key of the long line at its end or start (if there is none, the mark below zero), and its first and last short line.
    Every line of a longer passage lies in one of those that the passage holds whole.
    """
    from xxhash import xxh64_intdigest

    for step in (1, -1):
        for i, (_, line) in enumerate(lines):
            size, at, half = 0, i, 0
            while len(line) < least and 0 <= at < len(lines) and size < least:
                size += len(lines[at][1])
                if len(lines[at][1]) >= least:
                    half = line_key(lines[at][1]) >> 1
                at += step
            if size >= least:
                ends = sorted((i, at - step * (2 if half else 1)))
                mark = xxh64_intdigest(b"\n".join(x for _, x in lines[ends[0] : ends[1] + 1]), step if half and step > 0 else 2 if half else 0)
                yield mark >> 1, half or -(mark >> 1), lines[ends[0]][0], lines[ends[1]][0]


def repeated_lines(docs: DataFrame, max_edits: int = 2, min_bytes: int = 40, task_rows: int = 1_000_000, tile_rows: int = 1_000) -> DataFrame:
    """Every line that an earlier one makes redundant: ``doc_id, line, first_doc_id, first_line``.

    Lines are compared without white space around them, their edits counted in bytes of UTF-8. A line of at
    least ``min_bytes`` is redundant if an equal one, or one at most ``max_edits`` away, stands earlier by doc_id
    and line number (from 0). Equal lines meet by key. For the others, each distinct line is split into
    ``max_edits + 1`` segments, one of which any near line must contain; lines that share one at fitting places
    are verified. Of a segment that very many lines share, tiles of them meet in pairs.

    A shorter line is redundant if it belongs to a passage of at least ``min_bytes`` that stands earlier, line by
    line and without overlap: wrapped text and the short lines beside a repeated long one, but not a common
    phrase in new surroundings. Long lines next to it may differ by edits there too.

    Lines of documents without a doc_id take no part; rows that share a doc_id count as one document.
    """
    return matched_lines(docs, max_edits, min_bytes, task_rows, tile_rows).filter("redundant").drop("redundant")


def matched_lines(docs: DataFrame, max_edits: int, min_bytes: int, task_rows: int = 1_000_000, tile_rows: int = 1_000) -> DataFrame:
    """Every line with an earlier match, as in ``repeated_lines``, and whether that makes it ``redundant``.

    Lines under ``min_bytes`` match equal ones only, and are redundant as part of a passage. Blank lines are left out.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches):
            columns = list(zip(*((d, n, line_key(x), len(x) < min_bytes) for d, n, x in _lines(b, 1)))) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.bool_()])], names=["doc_id", "line", "key", "short"])

    def spots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches):
            found = []
            for row in range(b.num_rows):
                lines = list(_lines(b.slice(row, 1), 1))
                found += [(*p, lines[0][0]) for p in passages([x[1:] for x in lines], min_bytes)]
            columns = list(zip(*found)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["mark", "half", "start", "end", "doc_id"])

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        seen: set[int] = set()
        by_length: dict[int, list] = {}
        for b in pieces(batches):
            marks, keys = [], []
            if len(seen) > REMEMBERED:
                seen.clear()
            for _, _, line in _lines(b, min_bytes):
                key = line_key(line)
                if key not in seen:
                    seen.add(key)
                    if len(line) not in by_length:
                        by_length[len(line)] = probes(len(line), max_edits)
                    for start, end, seed, own in by_length[len(line)]:
                        marks.append(xxh64_intdigest(line[start:end], seed))
                        keys.append(key | own)
            yield pa.RecordBatch.from_arrays([pa.array(np.array(marks, "u8").view("i8")), pa.array(keys, pa.int64())], names=["mark", "key"])

    def shared(table: pa.Table) -> pa.Table:
        """Members of segments that at least two lines share, one of which has it as its own."""
        mark, key = table.column("mark").to_numpy(), table.column("key").to_numpy()
        order = np.lexsort((key, mark))
        mark, key = mark[order], key[order]
        new = np.ones(len(mark), bool)
        new[1:] = (mark[1:] != mark[:-1]) | (key[1:] >> 1 != key[:-1] >> 1)
        starts = np.flatnonzero(np.r_[True, mark[1:] != mark[:-1]])
        sizes = np.diff(np.r_[starts, len(mark)])
        wanted = np.repeat((np.add.reduceat(new.astype("i8"), starts) > 1) & (np.maximum.reduceat(key & 1, starts) > 0), sizes)
        last = np.r_[new[1:], True]  # the row of a line that says whether the segment is its own
        return pa.table({"mark": mark[wanted & last], "key": key[wanted & last]})

    where = written(texts.mapInArrow(places, "doc_id long, line long, key long, short boolean"), "lines")
    firsts = where.groupBy("key").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n"))
    tasks = where.filter("NOT short").count() * 12 // task_rows + 1
    marks = texts.mapInArrow(signed, "mark long, key long").withColumn("_task", F.pmod("mark", F.lit(tasks)))
    members = written(marks.groupBy("_task").applyInArrow(shared, "mark long, key long").select("mark", F.shiftright("key", 1).alias("half"), (F.col("key") % 2 == 1).alias("own")), "members")

    bit = F.shiftright("half", 10) % (64 * BITMAP_WORDS)
    words = members.select(F.floor(bit / 64).alias("word"), F.expr("shiftleft(1L, cast(shiftright(half, 10) % 64 as int))").alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    bitmap = np.zeros(BITMAP_WORDS, "i8")
    bitmap[words["word"].to_numpy(dtype="i8")] = words["bits"].to_numpy(dtype="i8")

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, seen = bitmap.tolist(), set()
        for b in pieces(batches):
            rows = []
            if len(seen) > REMEMBERED:
                seen.clear()
            for _, _, line in _lines(b, min_bytes):
                half = line_key(line) >> 1
                at = (half >> 10) % (64 * BITMAP_WORDS)
                if held[at >> 6] >> (at & 63) & 1 and half not in seen:
                    seen.add(half)
                    rows.append((half, line))
            halves, found = zip(*rows) if rows else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(halves, pa.int64()), pa.array(found, pa.binary())], names=["half", "text"])

    by_half = firsts.select(F.shiftright("key", 1).alias("half"), "first.doc_id", "first.line")
    chosen = members.select("half").distinct()
    candidates = texts.mapInArrow(wanted, "half long, text binary").groupBy("half").agg(F.first("text").alias("text")).join(chosen, "half").join(by_half, "half")

    def verify(table: pa.Table) -> pa.Table:
        found: dict[int, tuple[int, int, int]] = {}
        rows = table.to_pandas().sort_values(["mark", "left", "right", "doc_id", "line"])
        for (_, left, right), group in rows.groupby(["mark", "left", "right"], sort=False):
            near = list(group[["half", "text", "own", "tile", "doc_id", "line"]].itertuples(index=False, name=None))
            for i, (half, text, own, tile, *_) in enumerate(near):
                for its_half, other, its_own, its_tile, doc_id, line in near[:i]:
                    if half in found and found[half][:2] <= (doc_id, line):
                        break
                    if (own or its_own) and (left == right or tile != its_tile) and edits_within(text, other, max_edits):
                        found[half] = (doc_id, line, its_half)
                        break
        doc_ids, numbers, halves = zip(*found.values()) if found else ([], [], [])
        return pa.table({"half": pa.array(found, pa.int64()), "doc_id": pa.array(doc_ids, pa.int64()), "line": pa.array(numbers, pa.int64()), "other": pa.array(halves, pa.int64())})

    dealt = tiled(members, "mark", "half", tile_rows).join(candidates, "half").withColumn("_task", F.pmod(F.xxhash64("mark", "left", "right"), F.lit(tasks)))
    pairs = dealt.groupBy("_task").applyInArrow(verify, "half long, doc_id long, line long, other long").groupBy("half").agg(F.min(F.struct("doc_id", "line", "other")).alias("near"))
    pairs = written(pairs.select("half", F.struct("near.doc_id", "near.line").alias("near"), "near.other"), "near")
    near = pairs.drop("other")

    # A passage beside a long line counts for that line and for the earliest one near to it.
    read = texts.mapInArrow(spots, "mark long, half long, start long, end long, doc_id long").join(pairs.select("half", "other"), "half", "left")
    read = written(read.withColumn("half", F.explode(F.array_compact(F.array("half", "other")))).drop("other"), "passages")
    origin = read.groupBy("mark", "half").agg(F.min(F.struct("doc_id", "start", "end")).alias("origin"), F.count("*").alias("n")).filter("n > 1")
    again = read.join(origin, ["mark", "half"]).filter("doc_id != origin.doc_id OR start > origin.end")
    within = again.select("doc_id", F.explode(F.sequence("start", "end")).alias("line")).distinct().withColumn("within", F.lit(True))
    known = firsts.withColumn("half", F.shiftright("key", 1)).join(near, "half", "left").filter("n > 1 OR near IS NOT NULL")
    earlier = F.least("first", "near")
    return (
        where.join(known.select("key", earlier.alias("earlier")), "key")
        .filter(F.struct("doc_id", "line") != F.col("earlier"))
        .join(within, ["doc_id", "line"], "left")
        .select("doc_id", "line", F.col("earlier.doc_id").alias("first_doc_id"), F.col("earlier.line").alias("first_line"), (~F.col("short") | F.col("within").isNotNull()).alias("redundant"))
        .distinct()
    )


def drop_repeated_lines(docs: DataFrame, max_edits: int = 2, min_bytes: int = 40) -> DataFrame:
    """Take every line out of its text that an earlier one makes redundant (see ``repeated_lines``).

    A document that loses lines goes if all it has left is white space and lines that an earlier document has
    too. All other columns, and texts without such lines, stay as they are.
    """
    matched = written(matched_lines(docs, max_edits, min_bytes), "repeated")
    number = F.col("line").cast("int")
    known = F.collect_list(F.when(F.col("redundant") | (F.col("first_doc_id") < F.col("doc_id")), number))
    gone = matched.groupBy("doc_id").agg(F.collect_list(F.when(F.col("redundant"), number)).alias("gone"), known.alias("known")).filter(F.size("gone") > 0)
    cut = docs.select("doc_id", F.struct("*").alias("doc")).join(gone, "doc_id", "left").withColumn("lines", F.when(F.col("gone").isNotNull(), F.split("doc.text", F.lit("\n"))))
    without = lambda c: F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col(c)), lambda i: F.get(F.col("lines"), i))
    own = F.exists(without("known"), lambda x: x.rlike(r"\S"))
    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(F.array_join(without("gone"), "\n"))
    return cut.filter(F.col("gone").isNull() | own).select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
