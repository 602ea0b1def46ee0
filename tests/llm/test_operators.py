"""Corpus operators against brute force on small made-up rows, with nulls, ties, copies and empty tables."""

import math
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from tessera.llm import licenses, lines, mixing, packing, simhash, toxicity, urls, vectors

SCHEMA = "doc_id long, text string, source string, line string, count long"  # the last two clash with names used inside
TOKENIZER = "$TOKENIZER_DIR/word_bpe_49k.json"
WORDS = "amber basin cedar delta ember fjord grove haven inlet jetty knoll ledge marsh north orbit plain".split()


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(99)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(i % 40, 30) + ("" if i < 40 else f"\nnote {i}"), f"s{i % 7 // 4}", "x", 1) for i in range(60)]
    rows += [(100, None, None, None, None), (101, "", "s0", "x", 1), (102, " \n ", "s1", "x", 1), (None, "no id", "s0", "x", 1), (103, prose(7, 6000), "s0", "x", 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def reach(n, linked):
    """Smallest number that can be reached from each over links."""
    root = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_simhash_groups_equal_brute_force(docs):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs, tile_rows=8).filter("doc_id IS NOT NULL").collect()}
    ids = sorted(got)
    marks = [simhash.fingerprint(r.text) % 2**64 for r in docs.filter("doc_id IS NOT NULL").orderBy("doc_id").collect()]
    assert [got[i].fingerprint for i in ids] == [f"{m:016x}" for m in marks]
    near = [(a, b) for a in range(len(ids)) for b in range(a) if (marks[a] ^ marks[b]).bit_count() <= 3]
    assert [got[i].component_id for i in ids] == [ids[k] for k in reach(len(ids), near)]
    assert simhash.drop_near_duplicates(docs).columns == docs.columns


def test_bk_trees_find_all_within_the_radius():
    r = np.random.default_rng(2)
    values = np.unique(np.concatenate([r.integers(0, 2**63, 300, dtype="u8"), np.uint64(5) ^ (np.uint64(1) << r.integers(0, 64, 60, dtype="u8"))]))
    shard = (values % np.uint64(3)).astype("i8")
    found = {(q, n) for a, b in simhash.BKTrees(values, shard).within(values, shard, 3) for q, n in zip(a.tolist(), b.tolist())}
    near = (np.bitwise_count(values[:, None] ^ values[None]) <= 3) & (shard[:, None] == shard[None])
    assert found == set(zip(*(x.tolist() for x in np.nonzero(near))))


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_banded_edits_and_probes():
    r = random.Random(4)
    for _ in range(3000):
        a = bytes(r.choice(b"abc") for _ in range(r.randrange(4, 20)))
        b = bytes(c for c in a if r.random() > 0.07) + bytes(r.choice(b"abc") for _ in range(r.randrange(3)))
        d = distance(a, b)
        assert lines.edits_within(a, b, 2) == (d <= 2)
        if d <= 2 and min(len(a), len(b)) > 2:
            short, long = sorted((a, b), key=len)
            own = {(short[s : s + n], 3 * len(short) + i) for i, (s, n) in enumerate(lines.segments(len(short), 3))}
            assert own & {(long[s:e], seed) for s, e, seed, _ in lines.probes(len(long), 2)}


@pytest.mark.parametrize("tile_rows", [2, 1000])
def test_repeated_lines_equal_brute_force(spark, tile_rows):
    base = [prose(i, 9) for i in range(5)]
    rows = [(i, "\n".join([base[i % 5], base[(i + 1) % 5][:-1] + "#", f"only in {i} " + prose(90 + i, 8), "short"])) for i in range(12)]
    df = spark.createDataFrame([*rows, (50, None)], "doc_id long, text string")
    seen, want = [], set()
    for i, text in rows:
        for n, line in enumerate(x.encode() for x in text.split("\n")):
            if len(line) >= 40:
                if any(distance(line, s) <= 2 for s in seen):
                    want.add((i, n))
                seen.append(line)
    assert {(r.doc_id, r.line) for r in lines.repeated_lines(df, tile_rows=tile_rows).collect()} == want
    kept = {r.doc_id: r.text for r in lines.drop_repeated_lines(df).collect()}
    assert kept[50] is None
    assert all(kept[i] == "\n".join(x for n, x in enumerate(t.split("\n")) if (i, n) not in want) for i, t in rows)


def test_documents_of_short_lines_outlive_a_shared_header(spark):
    header = prose(1, 9)
    rows = [(1, f"{header}\nold rhyme\nnew moon"), (2, f"{header}\na verse of\nits own\nold rhyme"), (3, f"{header}\n \t\r\nnew moon\n"), (4, f"{header}\n\n"), (5, f"{header}\ntwice\ntwice")]
    kept = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {1: rows[0][1], 2: "a verse of\nits own\nold rhyme", 5: "twice\ntwice"}


def test_line_removal_keeps_other_columns(spark):
    names = ["gone", "known", "lines", "_gone", "doc", "line", "key"]
    df = spark.createDataFrame([(i, prose(1, 9) + f"\n{i}", *range(len(names))) for i in range(2)], "doc_id long, text string, " + ", ".join(f"{n} int" for n in names))
    got = lines.drop_repeated_lines(df)
    assert got.columns == df.columns and sorted(map(tuple, got.collect())) == [(0, prose(1, 9) + "\n0", *range(len(names))), (1, "1", *range(len(names)))]


def test_short_lines_go_with_the_passage_they_repeat(spark):
    verse = ["roses by the gate", "", "the gate is shut", "no one", "comes"]
    long = prose(3, 9)
    texts = [
        ["yes", *verse, "one end", long, "yes"],
        ["other words here", *verse, "another end", "no one", "yes"],  # the verse goes, its lines elsewhere stay
        ["comes", "no one", "the gate is shut", "roses by the gate"],  # known lines in a new order
        ["a reply", long[:-1] + "#", "yes", "and on"],  # beside a line that is near the earlier one
        [*["la la la la"] * 10],  # repeats itself; the first four stay
        ["new", long, "comes"],
    ]
    df = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {(r.doc_id, r.line): (r.first_doc_id, r.first_line) for r in lines.repeated_lines(df).collect()}
    assert set(got) == {(1, 1), (1, 3), (1, 4), (1, 5), (3, 1), (3, 2), *((4, n) for n in range(4, 10)), (5, 1)}
    assert (got[1, 3], got[3, 2], got[4, 9]) == ((0, 3), (0, 0), (4, 0))


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.expandvars(TOKENIZER))
    rows = packing.packed(docs, TOKENIZER, window=256).filter("doc_id IS NOT NULL").orderBy("doc_id", "start").collect()
    ids = {}
    for r in rows:
        assert r.length == len(r.ids) // 4 <= 256 and r.start == len(ids.get(r.doc_id, b"")) // 4
        ids[r.doc_id] = ids.get(r.doc_id, b"") + r.ids
    for r in docs.filter("doc_id IS NOT NULL").collect():
        assert np.frombuffer(ids[r.doc_id], "<u4").tolist() == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]


def test_ids_of_words_equal_those_of_the_tokenizer(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "REMEMBERED", 20)
    path = os.path.expandvars(TOKENIZER)
    tokenizer, known, r = Tokenizer.from_file(path), packing._WordIds(path), random.Random(8)
    words = ["It's", "'re'd", "x86_64", "a.b,c", "(1999)", "...", "Straße", "straße", "été", "Été", "ŉa", "ſs", "ĳssel", "e\u0301te", "ǆ", "жук", "naïve,", "<|endoftext|>", "a\tb", "\x00", "\x7f", "½", "no\u00a0break", "n" * 99]
    words += ["".join(r.choices("abzAZ019.,'\"-éßñÉ", k=r.randrange(1, 9))) for _ in range(3000)]
    for word in [*words, *words[:40]]:
        assert np.frombuffer(known[word], "<u4").tolist() == tokenizer.encode(word, add_special_tokens=False).ids, word


def test_best_fit_takes_the_tightest_window():
    lengths = np.random.default_rng(1).integers(1, 101, 400)
    room = []
    for n in sorted(lengths.tolist(), reverse=True):
        fits = [r for r in room if r >= n]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else 100) - n)
    where, offset = packing.best_fit_decreasing(lengths, 100)
    assert where.max() + 1 == len(room)
    assert sorted(100 - np.bincount(where, lengths)) == sorted(room)


def test_mixing_keeps_all_and_meets_the_limit(docs):
    rows = mixing.mixed(docs, max_repeats=2.0, block_tokens=500).collect()
    assert sum(r.mix_pass == 0 for r in rows) == docs.count()
    assert max(r.mix_pass for r in rows) <= 1
    known = [(r.doc_id, r.mix_pass) for r in rows if r.doc_id is not None]
    assert len(known) == len(set(known))


def test_toxicity_on_held_out_texts(spark):
    # Made-up texts: those marked harsh hold one of two invented insults.
    rows = [(i, prose(i, 40) + (f" {('grubling', 'snarkoid')[i % 2]} " if i % 3 == 0 else " ") + prose(500 + i, 10), int(i % 3 == 0), int(i % 6 == 0)) for i in range(300)]
    df = spark.createDataFrame([*rows, (999, None, None, 1)], "doc_id long, text string, harsh int, very int")
    chain = toxicity.fit(df.select("doc_id", "text"), df.filter("doc_id < 200").select("doc_id", "harsh", "very"), ["harsh", "very"])
    scored = toxicity.score(df, chain, ["harsh", "very"]).filter("doc_id BETWEEN 200 AND 300").collect()
    assert all((r.p_harsh > 0.5) == (r.harsh == 1) and (r.p_very > 0.5) == (r.very == 1) for r in scored)


def test_licences(spark):
    texts = ["Released under the MIT License. GNU General Public License, version 3 or later!", "CC BY-NC-SA 4.0", None, "", "mit der Lizenz"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.summary(df, {"mit license": "mit", "cc by": "cc-by"}).collect()}
    assert (got[0].n_base, got[0].first_word, got[0].base_labels, got[0].labels) == (1, 3, "mit", "gpl-3.0-or-later,mit")
    assert got[1].labels == "cc-by,cc-by-nc-sa-4.0"  # the shorter signatures lie within this one
    assert all((got[i].labels, got[i].score, got[i].first_word) == ("", 0.0, None) for i in (2, 3, 4))
    assert len(licenses.signatures()) > 200


def test_overlapping_signatures_equal_brute_force(spark):
    r = np.random.default_rng(8)
    phrases = ["a b", "b c", "c d e", "d e", "e f a", "f a b c", "c d", "b a", "a c e"]
    rules = [{"label": f"l{i}", "priority": str(p), "keyword": f" {t} ", "pattern": t} for i, (t, p) in enumerate(zip(phrases, [3, 1, 2, 1, 2, 4, 5, 2, 1]))]
    texts = ["a b c d e f a b c", *[" ".join(r.choice(list("abcdef"), 40)) for _ in range(40)], *["abcdef"[i:] + "abcdef" * 3 for i in range(6)]]
    texts = [" ".join(t.replace(" ", "")) for t in texts]
    want = set()
    for row, text in enumerate(texts):
        words = text.split()
        spans = []
        for i, rule in enumerate(rules):
            own = rule["pattern"].split()
            spans += [(int(rule["priority"]), n, n + len(own), i) for n in range(len(words)) if words[n : n + len(own)] == own]
        whole = [x for x in spans if not any(y != x and y[1] <= x[1] and x[2] <= y[2] for y in spans)]
        kept = []
        for x in sorted(whole):
            if not any(k[0] < x[0] and k[1] < x[2] and x[1] < k[2] for k in kept):
                kept.append(x)
        want |= {(row, f"l{i}", start, end) for _, start, end, i in kept}
    _, found = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), {"x y": "x"}, rules)
    assert {(x.doc_id, x.label, x.start_word, x.end_word) for x in found.collect()} == want


def test_licence_keywords_occur_in_all_that_the_patterns_match():
    for rule in licenses.signatures():

        @settings(max_examples=30, database=None, deadline=None, derandomize=True)
        @given(strategies.from_regex(rule["pattern"], fullmatch=True))
        def holds(text):
            assert rule["keyword"] in text

        holds()


def test_urls(spark):
    rows = [(1, "http://good.org/a", "see bad.org"), (2, "http://near.org/x?y", "at bad.org and near.org"), (3, "https://BAD.org/", None), (4, None, None), (5, "no url", ""), (6, "x://alone.org", "")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in urls.judge(df, {"good.org/": "allow", "bad.org/": "block"}).collect()}
    assert [got[i].verdict for i in range(1, 7)] == ["allow", "block", "block", "allow", "allow", "allow"]
    assert (got[2].host, got[2].path, got[3].host, got[4].host, got[6].path) == ("near.org", "/x", "bad.org", "", "")


def test_distrust_does_not_shrink_with_the_number_of_linking_hosts(spark):
    rows = [(0, "http://bad.org/", ""), (1, "http://good.org/", "see liked.org"), (2, "http://liked.org/", ""), (3, "http://part.org/x", ""), (4, "http://part.org/y", ""), (5, "http://part.org/z", "")]
    rows += [(i, f"http://n{i}.org/", "at bad.org") for i in range(10, 30)]
    rows += [(i, f"http://far{i}.org/", f"at {'n10' if i == 40 else f'far{i - 1}'}.org") for i in range(40, 45)]
    rules = {"good.org/": "allow", "bad.org/": "block", "part.org/x": "block"}
    got = {r.page_id: r for r in urls.judge(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert {i for i, r in got.items() if r.verdict == "block"} == {0, 3, *range(10, 30), 40, 41, 42}
    assert [got[i].distrust for i in (2, 4, 10, 43)] == pytest.approx([-0.85, 1 / 3, 0.85, 0.85**5])


@pytest.fixture(scope="module")
def points(spark):
    r = np.random.default_rng(6)
    x = r.normal(size=(120, 8))
    x[60:90] = x[:30] + r.normal(scale=0.1, size=(30, 8))
    x[90:100] = x[0]
    rows = [(i, v.tolist(), i % 3 if i < 90 else 0) for i, v in enumerate(x)]
    odd = [(200, None, 0), (201, [0.0] * 8, 0), (202, [float("nan")] * 8, 1), (203, [None] * 8, 1), (204, x[1].tolist(), None)]
    return x, spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int").repartition(4).cache()


def test_top_k_is_exact(points):
    _, df = points
    rows = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in df.collect() if r.vec_id not in (200, 202, 203)}
    want = []
    for q in (i for i in rows if i % 7 == 0):
        best = sorted((-sum(a * b for a, b in zip(rows[q], v)), i) for i, v in rows.items() if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    got = vectors.top_k(df, df.filter("vec_id % 7 = 0"), tile_rows=40, tile_queries=5).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_top_k_of_large_components(spark):
    rows = {1: [1e5, -3e6], 2: [2e8, 1.0], 3: [-0.5, 4e7], 4: [1.0, 1.0], 5: [1e300, 0.0], 6: [-1e300, 0.0]}
    df = spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<double>")
    whole = {i: [max(-(2**62), min(math.floor(256 * x), 2**62)) for x in v] for i, v in rows.items()}
    score = lambda a, b: max(-(2**63), min(sum(x * y for x, y in zip(whole[a], whole[b])), 2**63 - 1))
    got = {(r.query_id, r.vec_id): r.score for r in vectors.top_k(df, df).collect()}
    assert got == {(a, b): score(a, b) for a in rows for b in rows if a != b}


def test_links_of_tiny_huge_and_unequal_vectors(spark):
    rows = [(1, [1e-200, 1e-200]), (2, [1e200, 1e200]), (3, [1.0, 1.01]), (4, [1.0, 1.0, 0.0]), (5, [2.0, 2.0, 0.1]), (6, [1.0]), (7, []), (8, [5e-324, 0.0])]
    got = vectors.near_duplicate_vectors(spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label string")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (1, 4), 5: (1, 4), 6: (0, 6), 7: (0, 7), 8: (0, 8)}


def test_vector_groups_of_copies_and_repeated_ids(spark):
    a, b, c = [1.0, 0.0], [0.0, 1.0], [-1.0, 0.1]
    rows = [(1, a, "x"), (2, [1.0, -0.0], "x"), (3, a, "y"), (4, b, "x"), (4, a, "x"), (5, c, "x"), (5, c, "x"), (6, a, None), (7, None, "x"), (8, [0.0, 0.0], "x")]
    found = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string"))
    want = [(1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True), (4, 0, 4, True), (4, 2, 1, False), (5, 1, 5, True), (5, 1, 5, True), (6, 0, 6, True), (7, 0, 7, True), (8, 0, 8, True)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)


def test_cell_centres_read_their_vectors_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for b in batches:
            seen.add(b.num_rows)
            yield b

    units = spark.range(400).select(F.array(F.cos("id"), F.sin("id")).alias("unit")).mapInArrow(count, "unit array<double>")
    assert vectors.cell_centres(units, 3, share=1.0).shape == (3, 2)
    assert seen.value == 400


def test_vectors_meet_their_groups_by_hash_first(spark, points, capsys):
    vectors.near_duplicate_vectors(points[1]).explain()
    assert re.search(r"Join \[hash#", capsys.readouterr().out)


def test_vector_links_are_complete(points):
    x, df = points
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([i % 3 if i < 90 else 0 for i in range(120)])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label[None]) & ~np.eye(120, dtype=bool)
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(df, cell_rows=20, tile_rows=10).collect()}
    root = reach(120, list(zip(*np.nonzero(near))))
    assert [(got[i].n_links, got[i].component_id) for i in range(120)] == [(int(near[i].sum()), root[i]) for i in range(120)]
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(200, 205))


def test_links_across_cells_count_copies(points):
    rows = points[1].filter("vec_id < 120")
    links = lambda df: {r.vec_id: r.n_links for r in vectors.near_duplicate_vectors(df, cell_rows=20, tile_rows=10).collect()}
    once, twice = links(rows), links(rows.unionAll(rows.withColumn("vec_id", F.col("vec_id") + 1000)))
    assert twice == {i + more: 2 * n + 1 for i, n in once.items() for more in (0, 1000)}


def test_empty_tables(spark, points):
    none = spark.createDataFrame([], SCHEMA)
    labels = none.select("doc_id", F.lit(1).alias("toxic"))
    assert simhash.near_duplicates(none).count() == lines.drop_repeated_lines(none).count() == packing.packed(none, TOKENIZER).count() == 0
    assert mixing.mixed(none).count() == licenses.summary(none, {"mit license": "mit"}).count() == 0
    assert toxicity.score(none, toxicity.fit(none, labels, ["toxic"]), ["toxic"]).count() == 0
    assert urls.judge(spark.createDataFrame([], "page_id long, url string, html string"), {"a.org/": "allow"}).count() == 0
    nothing = points[1].limit(0)
    assert vectors.top_k(nothing, nothing).count() == vectors.near_duplicate_vectors(nothing).count() == 0
