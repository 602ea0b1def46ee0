"""The backoff model against one that keeps every count in a dictionary."""

import math
import zlib
from collections import Counter, defaultdict

import pytest

from tessera.llm.katz import RARE, discounts, scored

# Made-up sentences; some pairs of words repeat within and across documents.
PARTS = ["the cat sat on the mat", "a dog ran", "the dog sat", "on the", "cat", "The  end\n", "one of a kind", "sat on a mat near the door"]


def brute(docs):
    texts = {i: [*(t or "").lower().split(), ""] for i, t in docs}
    train = [i for i in texts if zlib.crc32(str(i).encode()) % 10]
    one = Counter(w for i in train for w in texts[i])
    two = Counter(p for i in train for p in zip(["", *texts[i]], texts[i]))
    total = sum(one.values())
    d1, d2 = discounts(Counter(one.values())), discounts(Counter(two.values()))
    kept = {w: d1[min(c, RARE + 1)] * c / total for w, c in one.items()}
    unseen = 1 - sum(kept.values())
    after = defaultdict(list)
    for (v, w), c in two.items():
        after[v].append((w, d2[min(c, RARE + 1)] * c / one[v]))
    p = {}
    for v, seen in after.items():
        held = sum(x for _, x in seen)
        scale = 1.0 if held < 1 - 1e-12 else one[v] / (one[v] + 1)
        weight = (1 - held * scale) / (1 - sum(kept[w] for w, _ in seen))
        p |= {(v, w): x * scale for w, x in seen} | {(v, None): weight}
        assert math.isclose(sum(x * scale for _, x in seen) + weight * (unseen + sum(k for w, k in kept.items() if (v, w) not in two)), 1)
    return {i: sum(math.log10(p.get((v, w)) or p.get((v, None), 1.0) * kept.get(w, unseen)) for v, w in zip(["", *t], t)) for i, t in texts.items()}


@pytest.mark.parametrize("block_tokens", [30, 10**6])
def test_scores_equal_a_dictionary_model(spark, block_tokens):
    docs = [(i, " ".join(PARTS[(i * k + k) % len(PARTS)] for k in range(1, 2 + i % 5)) + f" w{i % 37}") for i in range(150)] + [(900, None), (901, "")]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in scored(df, block_tokens).collect()}
    want = brute(docs)
    assert got.keys() == want.keys()
    assert all(math.isclose(got[i].score, want[i], rel_tol=1e-9) for i in want)
    assert got[900].n_tokens == 1


def test_no_documents(spark):
    assert scored(spark.createDataFrame([], "doc_id long, text string")).count() == 0
