import math
import random
import re

import numpy as np
import pytest

from fleetlens.llm import neighbours, url_filter

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]


def plain_rule(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(r), r, v) for v, r in RULES if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_rules_and_models(spark):
    rnd = random.Random(3)
    urls = [None, "", "no scheme", "http://", "HTTP://A.COM", "x://É.Com/a?b#c", "a://b://c.com/", "http://notexample.com/en/", "http://c.com?x=/en/",
            "http://example.com/en/", "https://Www.Example.com/en/1", "http://a.net/es/", "http://a.com/" + "lorem" * 6_000, "http://a\n.com/\n/b"]
    good, bad = "lorem dolor amet".split(), "xxzq qzzx zxqx".split()
    urls += [f"http://{rnd.choice(good)}.com/{rnd.choice(good)}{rnd.randint(1, 999)}" for _ in range(300)]
    urls += [f"http://{rnd.choice(bad)}.net/es/{rnd.choice(bad)}{rnd.randint(1, 999)}" for _ in range(300)]
    judged = [f"http://{rnd.choice(w)}.org/{rnd.choice(w)}{rnd.randint(1, 999)}" for w in (good, bad) for _ in range(50)]
    pages = spark.createDataFrame([(i, u, "x", 1.5) for i, u in enumerate(urls + judged)], "page_id long, url string, host string, score double")
    got = {r.page_id: r for r in url_filter.filter_urls(pages, RULES).collect()}
    for i, u in enumerate(urls + judged):
        host, path, rule, verdict = plain_rule(u)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), u
        assert got[i].verdict == verdict or verdict is None and got[i].verdict in ("allow", "block")
    right = [got[len(urls) + i].verdict == ("allow" if i < 50 else "block") for i in range(100)]
    assert sum(right) >= 95
    assert url_filter.filter_urls(pages.limit(0), RULES).count() == 0
    assert {r.verdict for r in url_filter.filter_urls(pages, []).collect()} == {"allow"}


def test_urls_are_judged_as_a_whole(spark):
    rnd = random.Random(9)
    good, bad = ("news", "science", "library", "garden"), ("casino", "xbonus", "jackpot", "zpoker")
    urls = [f"http://a.com/index.php?p={rnd.choice(good)}-{rnd.choice(good)}{rnd.randint(1, 99)}" for _ in range(300)]
    urls += [f"http://a.net/es/index.php?p={rnd.choice(bad)}-{rnd.choice(bad)}{rnd.randint(1, 99)}" for _ in range(300)]
    judged = [f"http://a.org/index.php{sign}p={w}-{w}" for sign in "?#" for w in good + bad]
    pages = spark.createDataFrame(list(enumerate(urls + judged)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.filter_urls(pages, RULES).collect()}
    own = [got[len(urls) + i] for i in range(len(judged))]
    assert [r.verdict for r in own] == (["allow"] * 4 + ["block"] * 4) * 2
    assert {(r.host, r.path) for r in own} == {("a.org", "/index.php")}


@pytest.mark.parametrize("rejected", ["http://xxzq.net/es/qzzx7", "http://qzzx.net/es/xxzq5", "http://zxqx.net/es/qzzx1"])
def test_one_rejected_url_is_enough(spark, rejected):
    rnd = random.Random(8)
    good = "lorem dolor amet".split()
    urls = [f"http://{rnd.choice(good)}.com/{rnd.choice(good)}{rnd.randint(1, 999)}" for _ in range(100)]
    judged = [rejected.replace(".net/es/", ".org/"), "http://dolor.org/amet5"]
    pages = spark.createDataFrame(list(enumerate([*judged, rejected, *urls])), "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.filter_urls(pages, RULES).collect()}
    assert (got[0], got[1]) == ("block", "allow")


def plain_score(url, models):
    """Mean log-likelihood difference of a URL's characters, in plain loops over (allow, block) training texts."""
    def chance(gram, texts):
        p = 1 / 256
        for k in range(1, 5):
            ends, context = gram[4 - k:], gram[4 - k:3]
            grams = [t[i:i + 4] for t in texts for i in range(len(t) - 3)]
            seen = sum(g.endswith(ends) for g in grams)
            total = sum(g[4 - k:3] == context for g in grams)
            p = (seen + 2 * p) / (total + 2)
        return p

    text = f"\n\n\n{url}\r"
    grams = [text[i:i + 4] for i in range(len(text) - 3)]
    return sum(math.log(chance(g, models[0]) / chance(g, models[1])) for g in grams) / len(grams)


def test_scores_match_plain_loops(spark):
    urls = ["http://ab.com/abba", "http://xy.net/es/yxxy", "http://ab.org/yx", "http://q.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r.score for r in url_filter.filter_urls(pages, RULES).collect()}
    own = ["http://ab.abba", "http://xy.yxxy", *urls[2:]]  # without what the rules matched
    models = [[f"\n\n\n{own[i]}\r"] for i in (0, 1)]
    for i, text in enumerate(own):
        assert got[i] == pytest.approx(plain_score(text, models))


def test_neighbours_recall_and_order(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((30, 24))
    rows = [(i, (centres[i % 30] + 0.4 * rng.standard_normal(24)).astype("f4").tolist(), 1) for i in range(1500)]
    rows += [(2000 + i, rows[0][1], 1) for i in range(40)] + [(5, rows[5][1], 1)]
    rows += [(3000, None, 1), (3050, [0.0] * 24, 1), (3100, [math.nan] * 24, 1), (3150, [None] * 24, 1), (None, rows[1][1], 1), (3200, [1.0, 2.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    found = neighbours.nearest(table, (table.vec_id % 50) == 0, block_values=400 * 24, query_rows=20).collect()
    ids = np.array([r[0] for r in rows[:1540]])
    vectors = np.array([r[1] for r in rows[:1540]])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = total = 0
    for q in ids[ids % 50 == 0]:
        score = unit @ unit[ids == q][0]
        best = sorted((-round(s, 12), i) for s, i in zip(score.tolist(), ids.tolist()) if i != q)[:5]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - score[ids == r.vec_id][0]) < 1e-12 for r in own)
        hits += len({i for _, i in best} & {r.vec_id for r in own})
        total += 5
    assert hits >= 0.95 * total and {r.query_id for r in found} == set(ids[ids % 50 == 0].tolist())
    assert neighbours.nearest(table.limit(0), table.vec_id % 50 == 0).count() == 0
