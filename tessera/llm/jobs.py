"""The operators applied to the corpus tables, each over its whole table.

Every function takes the session and the folder that holds the tables, and derives the columns of its
report from the operator's own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import codes, katz, languages, licenses, lines, mixing, packing, simhash, toxicity, urls, vectors, whitening
from tessera.sources.tables import read_table as table

#: The tokenizer that packing counts in; the variable is expanded on each worker.
TOKENIZER = "$TOKENIZER_DIR/word_bpe_49k.json"

#: Label columns of the toxicity chain, in its order.
CATEGORIES = ["low_quality", "toxic"]

LICENCE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``p_low_quality`` and ``p_toxic`` from a chain fitted on at most 10,000 labelled rows."""
    marked = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return toxicity.score(docs, toxicity.fit(docs, marked, CATEGORIES, sample_rows=10_000), CATEGORIES)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probabilities of low quality and toxicity of every document, and whether it counts as toxic."""
    scored = toxicity_scores(table(spark, sf_dir, "documents").select("doc_id", "text"), table(spark, sf_dir, "labels"))
    return scored.select("doc_id", "p_low_quality", "p_toxic", (F.col("p_toxic") > 0.5).alias("toxic"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document under a backoff model, beside that of a plain unigram one."""
    return katz.scored(table(spark, sf_dir, "documents"))


def licence_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and detected licences of every document."""
    return licenses.summary(table(spark, sf_dir, "documents"), LICENCE_PHRASES)


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pass and block of every copy of a document in the mixture."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    return mixing.mixed(docs, max_repeats=2.0, block_tokens=1_000_000).drop("text")


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines that an equal or nearly equal earlier line makes redundant, with the place of that line."""
    return lines.repeated_lines(table(spark, sf_dir, "documents"), max_edits=2, min_bytes=40)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    return urls.judge(table(spark, sf_dir, "pages"), URL_RULES)


def vector_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five vectors with the largest quantised inner product for every fiftieth vector."""
    embeddings = table(spark, sf_dir, "embeddings")
    return vectors.top_k(embeddings, embeddings.filter("vec_id % 50 = 0"), k=5)


def vector_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vectors of one label with a cosine of 0.93 or more: links, groups and the kept vector."""
    return vectors.near_duplicate_vectors(table(spark, sf_dir, "embeddings"), threshold=0.93)


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, sf_dir, "documents"), shingle=3, max_bits=3)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2,048 tokens, with a checksum of its ids."""
    pieces = packing.packed(table(spark, sf_dir, "documents"), TOKENIZER, window=2048, end_id=1)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; ``und`` for texts without a letter."""
    docs = table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(True))
    found = languages.identified(docs, languages.fit(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.coalesce("nearest", F.lit("und")).alias("lang_pred"), F.col("cosine").alias("score"), "rejected")


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first four whitened components of every vector; deviations beyond 64 bits are null."""
    points = whitening.whitened(table(spark, sf_dir, "embeddings"), components=4)
    return points.withColumn("deviation", F.col("deviation").try_cast("long"))


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A code of 16 bytes for every vector, with the error it brings."""
    return codes.compressed(table(spark, sf_dir, "embeddings"), parts=16, entries=64, rounds=2)
