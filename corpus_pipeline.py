"""From raw documents to packed training sequences.

Toxic documents go, then lines that repeat and near-duplicate documents; the sources are mixed to their target
weights and the result is packed. Every stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import jobs, lines, mixing, packing, simhash
from tessera.llm.shared import written
from tessera.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain does not find toxic."""
    scored = jobs.toxicity_scores(docs, read_table(spark, sf_dir, "labels"))
    return scored.filter(F.col("p_toxic") <= 0.5).select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document or line already has."""
    return lines.drop_repeated_lines(docs, max_edits=2, min_bytes=40)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=3)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in blocks of mixed sources; those of small sources appear up to twice."""
    return mixing.mixed(docs, max_repeats=2.0, block_tokens=1_000_000).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 2,048."""
    return packing.packed(docs, jobs.TOKENIZER, window=2048, end_id=1)


STAGES = [("toxicity", drop_toxic), ("line_dedup", drop_lines), ("near_dedup", drop_copies), ("mixing", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
