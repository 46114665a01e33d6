import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from fleetlens.llm import line_dedup, quality

SCHEMA = "doc_id long, text string, lang string, n_words string, runs int"


def test_quality_counts_match_a_plain_count(spark):
    rnd = random.Random(2)
    texts = [None, "", " \n ", "a b\na b\n\n\n#$ é<|>", "x " * 30, "\x1fa\x0bb"] + [
        " ".join(rnd.choice(["the", "of\n", "é", "#a", "b\t", "end."]) for _ in range(rnd.randint(1, 120))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, rnd.choice(["en", None]), "x", 1) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in quality.quality_rules(docs).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        again = {k + j for k, r in enumerate(runs) if runs.count(r) > 1 for j in range(8)}
        lines = text.split("\n")
        dup = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:k] for k, x in enumerate(lines))
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(again),
                len(words) < 20 or 100 * len(again) > 30 * len(words))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == want, text
        assert not (r.kept and r.base_failed)
    assert quality.quality_rules(docs.limit(0)).count() == 0


def test_quality_rejects_only_strange_texts(spark):
    rnd = random.Random(4)
    common = "the of and to in is it on as with".split()
    rare = ["".join(rnd.choice("abcdefghij") for _ in range(7)) for _ in range(500)]
    plain = [" ".join(rnd.choice(common if rnd.random() < 0.5 else rare) for _ in range(300)) for _ in range(60)]
    strange = [" ".join(w + "&%$#" for w in rnd.sample(rare, 200)), " ".join(rnd.sample(rare, 300))]
    docs = spark.createDataFrame([(i, t, "en", "x", 1) for i, t in enumerate(plain + strange)], SCHEMA)
    kept = {r.doc_id for r in quality.quality_rules(docs).where("kept").collect()}
    assert kept == set(range(60))


def test_quality_rejects_texts_without_common_words(spark):
    rnd = random.Random(5)
    # Made-up words for the test: two languages in different scripts, and a text that has the common words of neither.
    tongues = {"en": ("the of and to in is it on as with".split(), "abcdefghij"), "ru": ("и в не на я что он с как это".split(), "абвгдежзик")}
    rows = []
    for lang, (common, letters) in tongues.items():
        rare = ["".join(rnd.choice(letters) for _ in range(7)) for _ in range(3000)]
        rows += [(lang, " ".join(rnd.choice(common if rnd.random() < 0.5 else rare) for _ in range(300))) for _ in range(60)]
    rows.append(("en", " ".join("".join(rnd.choice("klmnopqrst") for _ in range(7)) for _ in range(300))))
    for some in (rows, [r for r in rows if r[0] == "en"]):
        docs = spark.createDataFrame([(i, t, lang, "x", 1) for i, (lang, t) in enumerate(some)], SCHEMA)
        got = {r.doc_id: r for r in quality.quality_rules(docs).collect()}
        assert [i for i, r in got.items() if not r.kept] == [len(some) - 1]
        assert got[len(some) - 1].word_distance == 1


def test_quality_compares_every_language_with_itself(spark):
    rnd = random.Random(7)
    rows = []
    codes = [a + b for a in "abcdefghijklmnop" for b in "abcdefghijklmnopqrstuvwxyz"]
    for lang in range(270):  # made-up languages that share no word; the later ones are smaller
        words = [f"{''.join(rnd.choice('abcdefghij') for _ in range(6))}{chr(0x4E00 + lang)}" for _ in range(30)]
        rows += [(codes[lang], " ".join(rnd.choice(words) for _ in range(400 - lang))) for _ in range(2)]
    limits = quality.QualityLimits(min_documents=2)
    docs = spark.createDataFrame([(i, t, lang, "x", 1) for i, (lang, t) in enumerate([*rows, ("none", None)])], SCHEMA)
    got = {r.doc_id: r for r in quality.quality_rules(docs, limits).collect()}
    assert len(got) == len(rows) + 1 and [i for i, r in got.items() if not r.kept] == [len(rows)]
    assert max(got[i].word_distance for i in range(len(rows))) < 0.5
    kept = quality.keep_good_documents(docs, limits)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(len(rows)))


@pytest.mark.parametrize("label", ["en", "qq", "none", None, "en-US"])
def test_quality_rejects_gibberish_under_any_label(spark, label):
    rnd = random.Random(9)
    common = "the of and to in is it on as with".split()
    word = lambda letters: "".join(rnd.choice(letters) for _ in range(7))
    good = [" ".join(rnd.choice(common) if rnd.random() < 0.5 else word("abcdefghij") for _ in range(300)) for _ in range(60)]
    # Made-up gibberish, and a good text with the wrong label.
    strange = [" ".join(word("klmnopqrst") for _ in range(300)) for _ in range(2)]
    rows = [(i, t, "en") for i, t in enumerate(good)] + [(100, good[0] + " more", label), (200, strange[0], label), (201, strange[1], label)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA.replace("n_words", "_lang").replace("runs", "_own"))
    assert {r.doc_id for r in quality.keep_good_documents(docs).collect()} == {*range(60), 100}


def plain_distance(own, reference):
    """Jensen-Shannon distance from its definition."""
    p, q = ({k: v / sum(c.values()) for k, v in c.items()} for c in (own, reference))
    middle = {k: (p.get(k, 0) + q.get(k, 0)) / 2 for k in {*p, *q}}
    return math.sqrt(sum(v * math.log2(v / middle[k]) for side in (p, q) for k, v in side.items() if v) / 2)


def test_quality_distances_match_a_plain_computation(spark):
    rnd = random.Random(12)
    texts = {lang: [" ".join(rnd.choice(words) for _ in range(rnd.randint(5, 60))) for _ in range(12)]
             for lang, words in {"en": "a bb the of x1".split(), "de": "das der a UND é!".split()}.items()}
    rows = [(lang, t) for lang, own in texts.items() for t in own]
    docs = spark.createDataFrame([(i, t, lang, "x", 1) for i, (lang, t) in enumerate(rows)], SCHEMA)
    got = {r.doc_id: r for r in quality.quality_rules(docs).collect()}
    kind = lambda c: "lower" if "a" <= c <= "z" else "upper" if "A" <= c <= "Z" else "digit" if c.isdigit() else "space" if c == " " else "mark" if c == "!" else "other"
    references = [(Counter(map(kind, "".join(own))), Counter(" ".join(own).split())) for own in texts.values()]
    for i, (_, text) in enumerate(rows):
        words = Counter(text.split())
        assert got[i].class_distance == pytest.approx(min(plain_distance(Counter(map(kind, text)), c) for c, _ in references), abs=1e-7)
        near = [plain_distance(own, w) if (own := {k: v for k, v in words.items() if k in w}) else 1 for _, w in references]
        assert got[i].word_distance == pytest.approx(min(near), abs=1e-7)


def plain_line_dedup(rows, min_words):
    """Every run of lines with enough words against all earlier ones, in plain loops."""
    seen, out = set(), {}
    for key, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        lines = text.split("\n")
        full = [i for i, x in enumerate(lines) if x.split()]
        gone = set()
        for a in range(len(full)):
            for b in range(a, len(full)):
                run = tuple(lines[i].strip() for i in full[a:b + 1])
                if sum(len(x.split()) for x in run) >= min_words:
                    if run in seen:
                        gone |= set(range(full[a], full[b] + 1))
                    seen.add(run)
        out[key] = ("\n".join(x for i, x in enumerate(lines) if i not in gone), len(gone))
    return out


@pytest.mark.parametrize("frequent", [1, 1_000])
def test_line_dedup_matches_plain_loops(spark, monkeypatch, frequent):
    monkeypatch.setattr(line_dedup, "FREQUENT", frequent)
    rnd = random.Random(6)
    lines = [" ".join(rnd.choice("abcdefgh") * rnd.randint(1, 3) for _ in range(rnd.randint(0, 6))) for _ in range(25)]
    block = "\n".join(lines[:8])
    rows = [(i, "\n".join(rnd.choice(lines) for _ in range(rnd.randint(0, 30)))) for i in range(60)]
    rows += [(100 + i, f"own {i}\n{block}\nmore {i}") for i in range(40)] + [(None, block), (200, f"{block}\n\n{block}"), (201, "")]
    docs = spark.createDataFrame([(k, t, "en", "x", 1) for k, t in rows] + [(300, None, None, None, None)], SCHEMA).repartition(7)
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs, min_words=12).collect()}
    want = plain_line_dedup(rows, 12)
    assert got[300].text is None and len(got) == len(rows) + 1
    for key, (text, removed) in want.items():
        assert (got[key].text, got[key].n_removed) == (text, removed), key
        assert got[key].n_words == "x"
    assert line_dedup.remove_repeated_lines(docs.limit(0)).count() == 0


def test_line_dedup_keeps_columns_of_any_name(spark):
    block = "\n".join(f"line {i} of it" for i in range(8))
    names = ["doc_id", "text", "_key", "_runs", "_lines", "_merged", "_hash", "_doc", "key", "first"]
    docs = spark.createDataFrame([(i, f"{i}\n{block}", *range(8)) for i in range(3)], names)
    got = sorted(tuple(r) for r in line_dedup.remove_repeated_lines(docs, min_words=12).collect())
    assert got == [(i, f"{i}\n{block}" if i == 0 else str(i), *range(8), 9, 8 * (i > 0)) for i in range(3)]


def test_window_minima():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 1000, 300).astype(np.uint64)
    first = rng.integers(0, 300, 2000)
    last = np.minimum(first + rng.integers(0, 300, 2000), 299)
    assert line_dedup.window_minima(values, first, last).tolist() == [values[a:b + 1].min() for a, b in zip(first, last)]


def test_fingerprints_are_the_smallest_lines_of_all_passages():
    rnd = random.Random(11)
    count = np.array([40, 0, 1, 60])
    hashes = np.array([rnd.randint(0, 30) for _ in range(101)], np.uint64)  # many lines repeat
    words = np.array([rnd.randint(0, 4) for _ in range(101)])
    at, around = line_dedup.fingerprints(hashes, words, count, 9)
    got = {(int(p), int(p) - w["above"], int(p) + w["below"]) for p, own in zip(at, around.to_pylist(), strict=True) for w in own}
    want = set()
    for begin, end in ((0, 40), (40, 41), (41, 101)):
        full = [i for i in range(begin, end) if words[i]]
        for a in range(len(full)):
            for b in range(a, len(full)):
                run = full[a:b + 1]
                total = words[run].sum()
                if total >= 9 and (total - words[run[-1]] < 9 or total - words[run[0]] < 9):
                    want.add((min(run, key=lambda i: (hashes[i], -i)), run[0], run[-1]))
    assert got == want and len(set(at.tolist())) == len(at)
