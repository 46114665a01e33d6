import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from fleetlens.llm import lexical


def terms_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))


def plain_ranking(items, docs, k):
    """Every item against every document in plain loops."""
    counted = [(key, terms_of(text)) for key, text in docs]
    filled = [c for _, c in counted if c]
    total, length = len(filled), sum(sum(c.values()) for c in filled)
    df = Counter(t for c in filled for t in c)
    wanted = {}
    for key, text in items:
        wanted.setdefault(key, set()).update(terms_of(text))
    out = set()
    for item, terms in wanted.items():
        scores = []
        for key, c in counted:
            norm = 50 + 50 * sum(c.values()) * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * norm))
                        for t in terms if t in c)
            if score and key is not None:
                scores.append((-score, key))
        out |= {(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("block_terms", [20_000, 25])
def test_ranking_matches_plain_loops(spark, monkeypatch, block_terms):
    monkeypatch.setattr(lexical, "CELLS", 1 << 13)  # many small batches
    rnd = random.Random(block_terms)
    vocabulary = [rnd.choice(["é", "Ab", "x", "Q7", "ß"]) + str(i) for i in range(120)]
    text = lambda n: rnd.choice([" ", "-", "\n"]).join(rnd.choice(vocabulary[:rnd.randint(5, 120)]) for _ in range(n))
    docs = [(i, text(rnd.randint(0, 80))) for i in range(300)]
    docs += [(1000 - i, docs[3][1]) for i in range(200)] + [(2000, None), (2001, ""), (2002, "?!"), (None, docs[3][1]), (2003, "é1 " * 20_000), (5, docs[5][1])]
    items = [(i, text(8)) for i in range(40)] + [(40, None), (41, ""), (42, "nowhere"), (3, text(3)), (3, docs[3][1]), (None, "é1 x2"), (43, text(400))]
    documents = spark.createDataFrame([(a, b, 9, "x") for a, b in docs], "doc_id long, text string, rank int, item string").repartition(3)
    benchmark = spark.createDataFrame([(a, b, 9) for a, b in items], "item_id long, text string, score int")
    got = lexical.rank_documents(benchmark, documents, k=7, block_terms=block_terms)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == plain_ranking(items, docs, 7)
    assert lexical.rank_documents(benchmark.limit(0), documents).count() == lexical.rank_documents(benchmark, documents.limit(0)).count() == 0


def test_whole_batches_are_passed_over():
    rng = np.random.default_rng(2)
    # Items and documents in ten languages that share no term.
    terms = [np.sort(rng.choice(30, 8, replace=False)) + 30 * (i % 10) for i in range(100)]
    root = lexical.item_tree(terms, rng.permutation(300))
    best = lexical.Best.empty(100, 5)
    scores = []
    for batch in range(4):
        values = np.zeros((1000, 300), np.int64)
        for d in range(1000):
            own = 30 * rng.integers(10)
            values[d, own:own + 30] = rng.integers(0, 50, 30) * (rng.random(30) < 0.3)
        lexical.search(root, np.arange(1000) + 1000 * batch, values, best)
        scores.append(np.stack([values[:, t].sum(axis=1) for t in terms]))
    scores = np.concatenate(scores, axis=1)
    for i in range(100):
        want = np.lexsort((np.arange(4000), -scores[i]))[:5]
        assert best.ids[i].tolist() == want.tolist() and best.scores[i].tolist() == scores[i][want].tolist()
    assert best.compared < 0.2 * 100 * 4000
