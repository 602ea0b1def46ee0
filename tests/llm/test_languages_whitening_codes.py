"""Language identification on held-out texts; whitening and vector codes against brute force on made-up vectors."""

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import codes, languages, whitening

# Invented syllables: three made-up languages.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["scht", "rund", "elb", "orn"], "cc": ["ção", "ñe", "ïl", "ou"]}


def text(lang, seed, words):
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES[lang], k=r.randrange(1, 4))) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    schema = "doc_id long, text string, lang string, nearest string, place int"  # the last two clash with names used inside
    rows = [(i, text("aabbcc"[i % 3 * 2 :][:2], i, 3 + i % 60), "aabbcc"[i % 3 * 2 :][:2], "x", 1) for i in range(150)]
    rows += [(i % 3, *r[1:]) for i, r in enumerate(rows[:9])]  # repeated ids
    odd = [(200, None, "aa", None, None), (201, "", "aa", None, None), (202, "12 -- 34_5", None, None, None), (None, text("bb", 7, 20), None, None, None), (203, text("cc", 8, 3 * languages.STEP // 10), None, "x", 1), (204, "жук", None, "", 0)]
    df = spark.createDataFrame([*rows, *odd], schema).repartition(3)
    model = languages.fit(df.filter("doc_id % 5 != 1"), sample_rows=20, centroids=3)
    got = languages.identified(df, model).collect()
    want = {r[0]: r[2] for r in rows}
    assert len(got) == len(rows) + len(odd)
    assert all(r.nearest == want[r.doc_id] and 0 < r.cosine <= 1 for r in got if r.doc_id in want and r.doc_id > 2)
    by_id = {r.doc_id: r for r in got}
    assert [(by_id[i].nearest, by_id[i].cosine) for i in (200, 201, 202)] == [(None, 0.0)] * 3
    assert (by_id[None].nearest, by_id[203].nearest) == ("bb", "cc")
    assert by_id[204].rejected and sum(r.rejected for r in got) < len(got) / 2


def test_trigrams_do_not_depend_on_the_step(monkeypatch):
    long = text("cc", 1, 200) + " 4.2 " + text("bb", 1, 50)
    whole = languages.trigram_counts(long)
    monkeypatch.setattr(languages, "STEP", 7)
    assert (languages.trigram_counts(long) == whole).all() and whole.sum() == sum(c.isalpha() for c in long)


@pytest.fixture(scope="module")
def vectors(spark):
    r = np.random.default_rng(5)
    x = r.normal(size=(90, 8)) * [3, 2, 1.5, 1, 1, 0.5, 0.2, 0.1]
    x[60:75] = x[3]
    rows = [(i, v.tolist(), i % 4 or None, 1, 2) for i, v in enumerate(x)] + [(7, x[5].tolist(), 1, 1, 2)]
    odd = [(200, None, 0, 1, 1), (201, [float("nan")] * 8, 0, 1, 1), (202, [None] * 8, None, 1, 1), (203, [], 0, 1, 1)]
    df = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int, row int, x int")  # the last two clash with names used inside
    return rows, df.repartition(4).cache()


def test_whitening_equals_brute_force(vectors):
    rows, df = vectors
    x = np.floor(256 * np.array([r[1] for r in rows]))
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    want = (x - sums / n) @ directions[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    got = whitening.whitened(df, components=3, block_rows=16).toPandas()
    assert len(got) == 3 * len(rows) and set(got.n) == {n}
    ids = np.array([r[0] for r in rows])
    for c in range(3):
        part = got[got.component == c + 1]
        assert np.allclose(part.explained, values[::-1][c] / values.sum())
        points = {i: sorted(part.whitened[part.vec_id == i]) for i in set(ids)}
        sign = np.sign(points[0][0] * want[0, c])
        assert all(np.allclose(p, sorted(sign * want[ids == i, c]), atol=1e-9) for i, p in points.items())
    assert sorted(map(int, got.deviation)) == sorted(np.repeat(((n * x - sums) ** 2).sum(axis=1), 3).astype(int).tolist())
    assert got.identity_error.max() < 1e-9


def brute_codes(rows, parts, entries, rounds):
    order = sorted((r[0], [int(np.floor(256 * c)) for c in r[1]], r[2]) for r in rows if r[1])
    cut = lambda x: [a.tolist() for a in np.array_split(np.array(x, dtype=object), parts)]
    books = [[cut(x)[p] for _, x, _ in order[:entries]] for p in range(parts)]
    far = lambda a, b: sum((u - v) ** 2 for u, v in zip(a, b))
    near = lambda x: [min((far(a, e), i) for i, e in enumerate(book)) for a, book in zip(cut(x), books)]
    for _ in range(rounds):
        found = [(cut(x), near(x)) for _, x, _ in order]
        for p in range(parts):
            for i in range(len(books[p])):
                if own := [x[p] for x, n in found if n[p][1] == i]:
                    books[p][i] = [sum(c) // len(own) for c in zip(*own)]
    result = [(i, "".join(f"{n:02x}" for _, n in near(x)), sum(d for d, _ in near(x)), label) for i, x, label in order]
    digest = sha256(",".join(str(c) for book in books for e in book for c in e).encode()).hexdigest()
    return [(i, code, e, sum(r[2] for r in result if r[3] == label), digest) for i, code, e, label in result]


@pytest.mark.parametrize("parts, entries, rounds", [(4, 16, 2), (3, 200, 1), (2, 5, 6)])
def test_codes_equal_brute_force(vectors, parts, entries, rounds):
    rows, df = vectors
    assert sorted(map(tuple, codes.compressed(df, parts, entries, rounds).collect())) == sorted(brute_codes(rows, parts, entries, rounds))


def test_large_components_and_other_lengths(spark):
    rows = [(i, [float(i % 5) * 1e5, 0.5 * i], 0) for i in range(20)] + [(i, [float(i)], 1) for i in range(20, 24)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r[0]: r[1:3] for r in codes.compressed(df, 1, 4, 2).collect()}
    want = [r for part in (rows[:20], rows[20:]) for r in brute_codes(part, 1, 4, 2)]
    assert got == {r[0]: r[1:3] for r in want}
    points = whitening.whitened(df).toPandas()
    assert sorted(points.groupby("vec_id").size()) == [1] * 4 + [2] * 20


def test_nothing_to_learn_from(spark, vectors):
    nothing = vectors[1].filter(F.lit(False))
    assert codes.compressed(nothing).count() == whitening.whitened(nothing).count() == 0
    assert whitening.whitened(vectors[1].filter("vec_id BETWEEN 60 AND 70")).count() == 0  # equal vectors have no variance
    docs = spark.createDataFrame([(1, "kalomi", None)], "doc_id long, text string, lang string")
    assert languages.identified(docs, languages.fit(docs)).collect() == [(1, None, 0.0, True)]
    assert languages.identified(docs.limit(0), languages.fit(docs.limit(0))).count() == 0
