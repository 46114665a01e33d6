import random
from collections import Counter

from fleetlens.llm import substrings


def test_cover_reaches_every_difference():
    assert {(a - b) % substrings.PERIOD for a in substrings.COVER for b in substrings.COVER} == set(range(substrings.PERIOD))


def test_removal_matches_a_plain_count(spark):
    rnd = random.Random(8)
    make = lambda n: "".join(rnd.choice("ab é\n") for _ in range(n))
    shared = [make(n) for n in (60, 95, 100, 101, 130, 400)]
    texts = [None, "", "a" * 350, "b" * 199, make(99), shared[5], shared[5]]
    texts += ["".join(rnd.choice([make(rnd.randint(0, 90)), rnd.choice(shared)]) for _ in range(rnd.randint(1, 6))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, kept string, starts int")
    data = [(t or "").encode() for t in texts]
    length = 120
    count = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    got = {r.doc_id: r for r in substrings.remove_repeats(docs, length=length).collect()}
    assert len(got) == len(texts)
    for i, d in enumerate(data):
        gone = set()
        for s in range(len(d) - length + 1):
            if count[d[s:s + length]] > 1:
                gone.update(range(s, s + length))
        spans = sum(s not in gone and s + 1 in gone for s in range(-1, len(d)))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(d), len(gone), spans)
        assert bytes(got[i].kept) == bytes(b for k, b in enumerate(d) if k not in gone)
    assert substrings.remove_repeats(docs.limit(0)).count() == 0


def test_equal_rows_and_null_keys(spark):
    rnd = random.Random(3)
    make = lambda n: "".join(rnd.choice("abcdefgh ") for _ in range(n))
    twice, once = make(500), make(500)
    # A text that repeats itself, one of a single character, and copies under equal and null keys.
    rows = [(None, twice), (None, twice), (1, once), (1, None), (1, None), (2, make(30) + "x" * 300), (3, make(250) * 2)]
    got = substrings.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed, r.n_spans) for r in got) == [
        (0, 500, 500, 1), (0, 500, 500, 1), (1, 0, 0, 0), (1, 0, 0, 0), (1, 500, 0, 0), (2, 330, 300, 1), (3, 500, 500, 1)]
