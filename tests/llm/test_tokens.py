import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fleetlens.llm import packing, token_files, tokens
from fleetlens.llm.bpe import BpeCodec

# Invented texts with odd white space, special tokens written out, scripts and marks.
ODD = [None, "", " ", "  a  b", "a \n b\n\n", "x<|endoftext|> y <|endoftext|>", "a\x1cb \x1d c", "ΣΑΣ ΌΣΟΣ İ", "a" * 3000, "é e ̈ ̈",
       "don't I'LL we've", "日本語 テキスト 12³Ⅷ", "'s", " 's", "\r\n \r\n", "<|startoftext|>hi", " a   b  c  ", "\x00\x01"]


def random_texts(n):
    rnd = random.Random(7)
    return ["".join(rnd.choice(" \n\ta.b'sé'1<|>Σ́x   ") for _ in range(rnd.randint(0, 40))) for _ in range(n)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(name):
    spec = tokens.tokenizer_spec(name)
    own, library = BpeCodec(spec), Tokenizer.from_str(spec)
    texts = ODD + random_texts(2000)
    ids, counts = own.encode(pa.array(texts, pa.string()))
    for text, part in zip(texts, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert part.tolist() == want, text
        if name.startswith("byte"):
            assert own.decode(part) == library.decode(want, skip_special_tokens=False)


def frame(spark, texts, start=0):
    rows = [(start + i, t, "extra", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, start int")


def test_digests_and_ids(spark):
    spec = tokens.tokenizer_spec("byte_bpe_50k.json")
    library = Tokenizer.from_str(spec)
    docs = frame(spark, ODD)
    got = {r.doc_id: r for r in tokens.encoding_digests(docs, spec).collect()}
    ids = {r.doc_id: r.ids for r in tokens.encode_documents(docs, spec).collect()}
    for i, text in enumerate(ODD):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert ids[i] == want and got[i].n_tokens == len(want)
        assert got[i].ids_sha256 == hashlib.sha256(np.array(want, "<u4").tobytes()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert tokens.encoding_digests(docs.limit(0), spec).count() == 0


def test_cuts_are_the_cheapest():
    rnd = random.Random(3)
    for _ in range(60):
        places = np.cumsum([rnd.randint(1, 9) for _ in range(9)])
        penalties = np.array([rnd.choice([0, 2, 5]) for _ in places])
        window = 12
        cost = {0: 0}
        for i, p in enumerate(places.tolist()):
            cost[p] = min(cost[q] + window - (p - q) + int(penalties[i]) for q in cost if p - q <= window)
        cuts = packing.window_cuts(places, penalties, window).tolist()
        spent = sum(window - (b - a) + int(penalties[places.tolist().index(b)]) for a, b in zip([0, *cuts], cuts))
        assert cuts[-1] == places[-1] and spent == cost[int(places[-1])]


@pytest.mark.parametrize("slice_bytes", [1 << 24, 3000])
def test_packing_keeps_every_id_once(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(tokens, "SLICE_BYTES", slice_bytes)
    spec = tokens.tokenizer_spec("byte_bpe_50k.json")
    library = Tokenizer.from_str(spec)
    rnd = random.Random(5)
    texts = ODD + [" ".join(rnd.choice(["word", "other.", "more", "end!\n"]) for _ in range(rnd.randint(1, 1500))) for _ in range(60)]
    docs = frame(spark, texts).coalesce(1)
    rows = packing.pack_documents(docs, spec).collect()
    sums = packing.packing_digests(docs, spec).collect()
    windows = {}
    for r, s in zip(rows, sums, strict=True):
        assert s.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and (r.doc_id, r.start) == (s.doc_id, s.start)
        assert r.offset == windows.get(r.sequence_id, 0) and r.length == len(r.ids) > 0
        windows[r.sequence_id] = r.offset + r.length
    for i, text in enumerate(texts):
        own = [r for r in rows if r.doc_id == i]
        want = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert sum((r.ids for r in own), []) == want
        assert [r.start for r in own] == [sum(len(q.ids) for q in own[:k]) for k in range(len(own))]
        assert {r.doc_tokens for r in own} == {len(want)}
    sizes = list(windows.values())
    assert max(sizes) <= 1024 and sum(1024 - n for n in sizes[:-1]) < 0.02 * sum(sizes)
    assert packing.pack_documents(docs.limit(0), spec).count() == 0


def test_token_files_round_trip(spark, tmp_path):
    spec = tokens.tokenizer_spec("word_bpe_49k.json")
    library = Tokenizer.from_str(spec)
    docs = frame(spark, ODD * 5).repartition(6).union(frame(spark, ["null key"]).selectExpr("null", "text", "ids", "start"))
    token_files.write_token_files(docs, spec, str(tmp_path / "a"), end_id=2)
    stored = token_files.read_token_files(spark, str(tmp_path / "a"))
    rows = sorted(stored.collect(), key=lambda r: r.start)
    sums = {r.start: r for r in token_files.token_file_digests(stored).collect()}
    assert [r.doc_id for r in rows] == [None, *range(len(ODD) * 5)]
    at = 0
    for r, text in zip(rows, ["null key", *ODD * 5], strict=True):
        assert r.start == at and r.ids == library.encode(text or "", add_special_tokens=False).ids + [2]
        at += len(r.ids)
        assert sums[r.start].ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and sums[r.start].n_tokens == len(r.ids)
    one = stored.where("doc_id = 7")
    assert [(r.doc_id, r.start) for r in one.collect()] == [(r.doc_id, r.start) for r in rows if r.doc_id == 7]
    plan = stored.where("doc_id = 8")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan orc") == 1 and "EqualTo(doc_id,8)" in plan  # the files are read once, and only where the document may be
    token_files.write_token_files(docs.limit(0), spec, str(tmp_path / "b"), end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "b")).count() == 0
