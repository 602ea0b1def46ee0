"""Mix the sources of a corpus by temperature, as blocks that each hold the target weights."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.shared import WORD, written

#: Slices of a source's permutation whose exact token counts are kept.
SLICES = 256
#: Largest table of those counts that is sent to every executor.
BROADCAST_BYTES = 64_000_000


def exponent(totals: DataFrame, max_repeats: float, target_entropy: float | None = None) -> float:
    """The exponent in [0, 1] that source shares are raised to.

    0 gives every source the same weight, 1 leaves the shares as they are. The search narrows the interval to
    the smallest exponent at which the smallest source is repeated at most ``max_repeats`` times and, if
    ``target_entropy`` (in nats) is given, the entropy of the weights is no higher than that. ``totals`` holds
    ``tokens`` of each source; only sums over it reach this process.
    """
    low, high, parts = 0.0, 1.0, 32
    largest = totals.agg(F.max("tokens")).first()[0]
    size = F.col("tokens") / F.lit(float(largest))
    for _ in range(4):
        grid = [low + (high - low) * i / parts for i in range(parts + 1)]
        sums = [x for a in grid for x in (F.sum(F.pow(size, F.lit(a))), F.sum(F.pow(size, F.lit(a)) * F.log(size)))]
        *found, least = totals.agg(*sums, F.min(size)).first()

        def fits(i: int) -> bool:
            entropy = math.log(found[2 * i]) - grid[i] * found[2 * i + 1] / found[2 * i]
            return least ** (grid[i] - 1) <= max_repeats and (target_entropy is None or entropy <= target_entropy)

        at = next((i for i in range(parts + 1) if fits(i)), parts)
        low, high = grid[max(at - 1, 0)], grid[at]
    return high


def mixed(docs: DataFrame, max_repeats: float = 2.0, target_entropy: float | None = None, block_tokens: int = 1_000_000, seed: int = 5) -> DataFrame:
    """Deal documents into blocks in which every source has its target weight.

    A source's weight is its share of all tokens (words and one end for each text) raised to ``exponent``.
    The budget is the smallest at which each document appears at least once: the largest source is passed
    through once and smaller ones up to ``max_repeats`` times, so nothing is lost. Each pass goes through a
    source in a new random order, and its tokens are spread evenly over all blocks of about ``block_tokens``.
    A last, partial pass takes the documents that come first in its order.

    Returns the columns of ``docs`` with ``mix_pass`` (0, 1, ...) and ``mix_block``. Rows lie in files block
    by block, shuffled within each. Documents without a source are a source of their own.
    """
    passes = math.ceil(max_repeats)
    tokens = F.regexp_count(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(WORD)) + 1
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    place = lambda c: F.shiftrightunsigned(F.xxhash64("doc_id", "text", c, F.lit(seed)), 11) / F.lit(float(2**53))
    slice_of = lambda at: F.floor(at * SLICES).cast("int")

    sized = docs.select(source.alias("key"), tokens.alias("tokens"), F.posexplode(F.array(*[slice_of(place(F.lit(c))) for c in range(passes)])).alias("pass", "slice"))
    counts = written(sized.groupBy("key", "pass", "slice").agg(F.sum("tokens").alias("tokens")), "slices")
    totals = written(counts.filter("pass = 0").groupBy("key").agg(F.sum("tokens").alias("tokens")), "sources")
    sources, largest = totals.agg(F.count("*"), F.max("tokens")).first()
    if not sources:
        return docs.select("*", F.lit(0).alias("mix_pass"), F.lit(0).cast("long").alias("mix_block"))
    power = exponent(totals, max_repeats, target_entropy)
    repeats = F.pow(F.lit(float(largest)) / F.col("tokens"), F.lit(1 - power))
    budget = totals.agg(F.sum(repeats * F.col("tokens"))).first()[0]
    blocks = math.ceil(budget / block_tokens)

    # For each source and pass: where in it, in shares of its tokens, each slice begins and how much it holds.
    by_slice = F.sort_array(F.collect_list(F.struct("slice", F.col("tokens").cast("double").alias("tokens"))))
    grown = F.aggregate(
        by_slice, F.struct(F.lit(0.0).alias("sum"), F.expr("cast(map() as map<int, struct<start: double, width: double>>)").alias("at")),
        lambda s, x: F.struct((s["sum"] + x["tokens"]).alias("sum"), F.map_concat(s["at"], F.create_map(x["slice"], F.struct(s["sum"].alias("start"), x["tokens"].alias("width")))).alias("at")),
    )
    orders = counts.groupBy("key", "pass").agg(grown["at"].alias("at")).groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("pass", "at"))).alias("orders"))
    plan = totals.select("key", F.col("tokens").alias("total"), repeats.alias("repeats")).join(orders, "key")
    if sources * passes * SLICES * 32 <= BROADCAST_BYTES:
        plan = F.broadcast(plan)

    def position(c: int):
        at = place(F.lit(c))
        held = F.col("orders")[F.lit(c)][slice_of(at)]
        return c + (held["start"] + held["width"] * (at * SLICES - slice_of(at))) / F.col("total")

    ranked = docs.select(F.struct("*").alias("doc"), "doc_id", "text", source.alias("key")).join(plan, "key")
    copies = ranked.select("doc", "repeats", F.posexplode(F.array(*[position(c) for c in range(passes)])).alias("mix_pass", "position")).filter("position < repeats OR mix_pass = 0")
    dealt = copies.withColumn("mix_block", F.least(F.floor(F.col("position") / F.col("repeats") * blocks), F.lit(blocks - 1)).cast("long"))
    shuffled = dealt.withColumn("_order", F.xxhash64("position", F.lit(seed))).repartition("mix_block").sortWithinPartitions("mix_block", "_order")
    taken = [c for c in docs.columns if c not in ("mix_pass", "mix_block")]
    return shuffled.select(*[F.col("doc")[c].alias(c) for c in taken], "mix_pass", "mix_block")
