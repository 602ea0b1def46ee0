"""Find licences in texts with ordered signature rules, in DataFrame operations only."""

from __future__ import annotations

import csv
import json
from pathlib import Path

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.shared import lower_ascii, written

SIGNATURES = Path(__file__).with_name("license_signatures.tsv")


def signatures(path: str | Path = SIGNATURES) -> list[dict[str, str]]:
    """The rules of a tab-separated file: label, priority (1 is highest), keyword and pattern.

    Keywords and patterns are matched against lower-case words with single spaces between them.
    """
    with open(path, encoding="utf-8", newline="") as f:
        return list(csv.DictReader(f, delimiter="\t", quoting=csv.QUOTE_NONE))


def spaced_words(text):
    """The words of a text (runs of ASCII letters, digits and anything beyond ASCII) in lower case,
    each with one space before and after it; one space if there are none."""
    return F.regexp_replace(F.concat(F.lit(" "), lower_ascii(text), F.lit(" ")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")


def spaces(text):
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def scan(docs: DataFrame, phrases: dict[str, str], rules: list[dict[str, str]] | None = None) -> tuple[DataFrame, DataFrame]:
    """Places of plain phrases, and the licences that signature rules detect, in every whole text.

    A rule's regular expression runs only on texts that hold its keyword. A detection that lies within
    another gives way to it; of equal spans the rule with the higher priority stays, as it does of two
    that overlap in part (one that has given way itself removes no other). ``phrases`` maps phrases of lower-case words to labels.

    Returns two tables that share ``row``. The first has one row per document: ``row, doc_id, n_words,
    n_base, first_word, last_word, base_labels``. The second has the detections: ``row, doc_id, label,
    priority, start_word, end_word`` (the end is exclusive). Null texts are empty.
    """
    rules = signatures() if rules is None else rules
    keywords = F.from_json(F.lit(json.dumps(sorted({r["keyword"] for r in rules}))), "array<string>")
    table = F.from_json(F.lit(json.dumps([r | {"priority": int(r["priority"])} for r in rules])), "array<struct<label string, priority int, keyword string, pattern string>>")

    def places(rule):
        """Spaces before each match, counted from the match before it (which took one itself), and words in it."""
        parts = F.split("words", F.concat(F.lit(" (?="), rule["pattern"], F.lit(" )")))
        inside = lambda part: spaces(F.call_function("regexp_extract", F.concat(part, F.lit(" ")), F.concat(F.lit("^(?:"), rule["pattern"], F.lit(") ")), F.lit(0)))
        return F.transform(parts, lambda part: F.struct(spaces(part).alias("words"), inside(part).alias("inside")))

    phrase = " (?=(?:" + "|".join(phrases) + ") )"
    held = F.filter(keywords, lambda k: F.contains("words", k))
    texts = docs.select(F.col("doc_id"), spaced_words(F.col("text").cast("string")).alias("words")).withColumn("held", held)
    parts = F.split("words", F.lit(phrase))
    counted = F.when(F.greatest(F.lit(False), *[F.contains("words", F.lit(p)) for p in phrases]), parts).otherwise(F.array("words"))
    seen = texts.withColumn("parts", counted).select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        (spaces("words") - 1).cast("long").alias("n_words"),
        (F.size("parts") - 1).cast("long").alias("n_base"),
        spaces(F.col("parts")[0]).cast("long").alias("first_word"),
        (spaces("words") - 1 - spaces(F.element_at("parts", -1))).cast("long").alias("last_word"),
        F.array_compact(F.array(*[F.when(F.contains("words", F.lit(f" {p} ")), F.lit(label)) for p, label in phrases.items()])).alias("base_labels"),
        F.when(F.size("held") > 0, F.transform(F.filter(table, lambda r: F.array_contains("held", r["keyword"])), lambda r: F.struct(r["label"].alias("label"), r["priority"].alias("priority"), places(r).alias("places")))).alias("hits"),
    )
    seen = written(seen, "licences")

    rule = seen.select("row", "doc_id", F.posexplode("hits").alias("rule", "hit")).select("row", "doc_id", "rule", "hit.label", "hit.priority", F.posexplode("hit.places").alias("n", "place"))
    so_far = Window.partitionBy("row", "rule").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    spans = rule.withColumn("start_word", F.sum("place.words").over(so_far) + F.col("n") - 1).filter("n > 0").withColumn("end_word", F.col("start_word") + F.col("place.inside"))
    by_place = Window.partitionBy("row").orderBy("start_word", F.desc("end_word"), "priority", "rule")
    outer = F.max("end_word").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    whole = spans.withColumn("outer", outer).filter("outer IS NULL OR end_word > outer")
    # Runs of overlapping spans: in each, by priority, a span stays unless one that stays and ranks higher overlaps it.
    apart = F.sum(F.when(F.col("start_word") >= F.col("outer"), 1).otherwise(0)).over(by_place.rowsBetween(Window.unboundedPreceding, 0))
    span = F.struct("priority", "start_word", "end_word", "label")
    beaten = lambda kept, x: F.exists(kept, lambda k: (k["priority"] < x["priority"]) & (k["start_word"] < x["end_word"]) & (x["start_word"] < k["end_word"]))
    runs = whole.withColumn("run", apart).groupBy("row", "run").agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(span)).alias("spans"))
    kept = F.aggregate("spans", F.slice("spans", 1, 0), lambda kept, x: F.when(beaten(kept, x), kept).otherwise(F.array_append(kept, x)))
    detections = (
        runs.select("row", "doc_id", F.explode(F.when(F.size("spans") > 1, kept).otherwise(F.col("spans"))).alias("span"))
        .select("row", "doc_id", "span.label", "span.priority", "span.start_word", "span.end_word")
    )
    facts = seen.drop("hits").withColumns({c: F.when(F.col("n_base") > 0, F.col(c)) for c in ("first_word", "last_word")})
    return facts, detections


def summary(docs: DataFrame, phrases: dict[str, str], rules: list[dict[str, str]] | None = None) -> DataFrame:
    """One row per document: the phrase columns of ``scan``, all labels and a score.

    The score is 0 without a detection and nears 1 with the number of words of the longest one.
    """
    facts, detections = scan(docs, phrases, rules)
    found = detections.groupBy("row").agg(F.collect_set("label").alias("found"), (1 - F.pow(F.lit(0.5), F.max(F.col("end_word") - F.col("start_word")))).alias("score"))
    labels = lambda c: F.array_join(F.sort_array(F.array_distinct(c)), ",")
    return facts.join(found, "row", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        labels("base_labels").alias("base_labels"),
        labels(F.concat("base_labels", F.coalesce("found", F.array().cast("array<string>")))).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
