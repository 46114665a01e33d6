import random
import re

import numpy as np
import pytest
import xxhash

from fleetlens.llm import simhash
from fleetlens.llm.components import components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, max_bits=3):
    root = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= max_bits:
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


@pytest.mark.parametrize("bucket_rows", [20_000, 10])
def test_links_match_all_pairs(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(simhash, "PAIR_ROWS", 50)
    rnd = random.Random(1)
    values = [rnd.getrandbits(64) for _ in range(150)]
    values += [v ^ sum(1 << rnd.randrange(64) for _ in range(rnd.randint(1, 5))) for v in values for _ in range(2)]
    values += [rnd.getrandbits(14) for _ in range(150)]
    values = sorted({v & (2**64 - 1) for v in values}, key=lambda v: v if v < 2**63 else v - 2**64)
    signed = [v if v < 2**63 else v - 2**64 for v in values]
    links = simhash.print_links(spark.createDataFrame([(v,) for v in signed], "print long"), bucket_rows=bucket_rows)
    got = {r.node: r.root for r in components(links).collect()}
    want = plain_components(values)
    assert {v: got.get(v, v) for v in signed} == {v: signed[r] for v, r in zip(signed, want, strict=True)}


def test_near_duplicates(spark):
    rnd = random.Random(9)
    words = ["Aa", "b", "é", "dd\t", "e\n", "f"]
    texts = [None, "", "One", "one two", "ONE\ttwo", " "] + [" ".join(rnd.choice(words) for _ in range(rnd.randint(1, 60))) for _ in range(60)]
    texts += [t for t in texts[6:20] for _ in range(3)] + ["long " * 70_000]
    docs = spark.createDataFrame([(i + 5, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, print int, root string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    for i, (p, root) in enumerate(zip(prints, plain_components(prints), strict=True)):
        assert (got[i + 5].fingerprint, got[i + 5].component_id) == (f"{p:016x}", root + 5)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    order = np.random.default_rng(1).permutation(300).tolist()
    links = spark.createDataFrame(list(zip(order, order[1:], strict=False)) + [(1000, 999), (5, 5)], "a long, b long")
    got = {r.node: r.root for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(300)}, 999: 999, 1000: 999}
