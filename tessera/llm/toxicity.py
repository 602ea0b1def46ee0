"""Toxicity of texts by a chain of linear classifiers over labelled categories."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.shared import written

#: Letters at the start by which a longer word also counts as a member of its family.
STEMS = (4, 5)
MARKS = ".,;:!?|\"'()[]*#$%&_-"


def terms(text: str | None) -> set[str]:
    """The words of a text in lower case without marks around them, the beginnings of long ones, and
    (with a space before) the marks that words carry."""
    raw = set((text or "").lower().split())
    words = {w.strip(MARKS) for w in raw}
    return (words | {w[:n] + "~" for n in STEMS for w in words if len(w) > n} | {" " + w[-2:] for w in raw if w[-2:].strip(MARKS) == ""}) - {""}


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights and intercept (last) of a ridge-penalised logistic regression, by Newton's method.

    Classes weigh alike. With one class only, the intercept says so.
    """
    x = np.hstack([x, np.ones((len(x), 1))])
    share = np.clip(y.mean() if len(y) else 0.0, 1e-3, 1 - 1e-3)
    weight = np.where(y > 0, 0.5 / share, 0.5 / (1 - share))
    w = np.zeros(x.shape[1])
    w[-1] = 0.0 if 0 < y.sum() < len(y) else np.log(share / (1 - share))
    if not 0 < y.sum() < len(y):
        return w
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (weight * (p - y)) + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


class ClassifierChain:
    """Linear models, one for each category, each of which sees the probabilities of those before it.

    While training, a row's earlier probabilities come from models that were fitted without its fold, so
    later models learn from probabilities as good as they will meet. ``found`` has the numbers of the
    ``vocabulary`` terms in each training text, ``labels`` a 0/1 column for each category.
    """

    def __init__(self, vocabulary: list[str], found: list[list[int]], labels: np.ndarray, folds: int = 5):
        self.column = {t: i for i, t in enumerate(vocabulary)}
        x = self.features(found)
        fold = np.arange(len(x)) % folds
        self.weights = []
        for c in range(labels.shape[1]):
            y = labels[:, c].astype(float)
            out_of_fold = np.zeros(len(x))
            for f in range(folds):
                out_of_fold[fold == f] = probability(x[fold == f], fit_logistic(x[fold != f], y[fold != f]))
            self.weights.append(fit_logistic(x, y))
            x = np.hstack([x, out_of_fold[:, None]])

    def numbers(self, text: str | None) -> list[int]:
        return [self.column[t] for t in terms(text) if t in self.column]

    def features(self, found: list[list[int]]) -> np.ndarray:
        x = np.zeros((len(found), len(self.column)))
        for i, f in enumerate(found):
            x[i, f] = 1
        return x

    def predict(self, texts: list[str | None]) -> np.ndarray:
        """One probability for each text and category."""
        x = self.features([self.numbers(t) for t in texts])
        for w in self.weights:
            x = np.hstack([x, probability(x, w)[:, None]])
        return x[:, len(self.column) :]


def telling_terms(rows: DataFrame, categories: int, size: int = 64, least: int = 3, clear: float = 2.5) -> list[str]:
    """For each category, the ``size`` terms that stand out most in its texts.

    A term stands out by the texts of the category that have it beyond those expected, in units of the
    spread of that number. ``rows`` has ``text`` and the labels ``_0, _1, ...``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            seen: dict[str, list[int]] = {}
            for text, *marks in zip(b.column(0), *[c.to_pylist() for c in b.columns[1:]]):
                for t in terms(text.as_py()):
                    sums = seen.setdefault(t, [0] * (categories + 1))
                    sums[0] += 1
                    for i, m in enumerate(marks):
                        sums[i + 1] += m
            columns = list(zip(*seen.values())) or [[]] * (categories + 1)
            yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), *[pa.array(c, pa.int64()) for c in columns]], names=["term", "n", *[f"n{i}" for i in range(categories)]])

    marks = [f"_{i}" for i in range(categories)]
    shares = rows.select(F.count("*"), *[F.avg(m) for m in marks]).first()
    counted = rows.select("text", *marks).mapInArrow(count, ", ".join(["term string, n long", *[f"n{i} long" for i in range(categories)]]))
    counts = written(counted.groupBy("term").agg(*[F.sum(c).alias(c) for c in counted.columns[1:]]).filter(F.col("n") >= least), "terms")
    chosen: dict[str, None] = {}
    for i in range(categories):
        spread = (F.col(f"n{i}") - F.col("n") * F.lit(shares[i + 1])) / F.sqrt(F.col("n") * (1 - F.col("n") / F.lit(shares[0] + 1.0)))
        best = counts.select("term", spread.alias("spread")).filter(F.col("spread") > clear).orderBy(F.desc("spread"), "term").limit(size)
        chosen |= dict.fromkeys(r.term for r in best.collect())
    return list(chosen)


def fit(docs: DataFrame, labels: DataFrame, categories: list[str], sample_rows: int = 10_000, seed: int = 11) -> ClassifierChain:
    """Fit a chain on at most ``sample_rows`` labelled documents, chosen at random.

    ``labels`` holds ``doc_id`` and one 0/1 column for each of ``categories``, in the order of the chain.
    Rows with a null label are left out. Only the numbers of the chosen terms in the sampled texts are
    collected. Without labelled rows every probability is near zero.
    """
    marks = [f"_{i}" for i in range(len(categories))]
    known = labels.select("doc_id", *[F.col(c).cast("int").alias(m) for c, m in zip(categories, marks)]).dropna()
    chosen = known.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(sample_rows)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = written(texts, "labelled")
    empty = ClassifierChain(telling_terms(rows, len(categories)), [], np.zeros((0, len(categories))))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = pa.array([empty.numbers(t.as_py()) for t in b.column(1)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([b.column(0), found, *b.columns[2:]], names=["doc_id", "found", *b.schema.names[2:]])

    coded = rows.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *marks).mapInArrow(encode, "doc_id long, found array<int>, " + ", ".join(f"{m} int" for m in marks))
    sample = coded.toPandas().sort_values("doc_id", kind="stable")
    return ClassifierChain(list(empty.column), [list(f) for f in sample.found], sample[marks].to_numpy(dtype=int))


def score(docs: DataFrame, chain: ClassifierChain, categories: list[str]) -> DataFrame:
    """``docs`` with the probability of each category in ``p_<category>``; all other columns stay."""
    names = [f"p_{c}" for c in categories]
    schema = ", ".join(f"`{n}` double" for n in names)
    held = docs.drop(*names)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = b.schema.get_field_index("text")
            parts = [chain.predict([t.as_py() for t in b.column(at).slice(i, 500)]) for i in range(0, len(b), 500)]
            p = np.concatenate(parts) if parts else np.zeros((0, len(names)))
            yield pa.RecordBatch.from_arrays([*b.columns, *[pa.array(p[:, i]) for i in range(len(names))]], names=[*b.schema.names, *names])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in held.schema)
    return held.mapInArrow(judge, f"{fields}, {schema}")
