"""Byte-pair encoding of many texts at once, in numpy.

Texts are cut at spaces into pieces; columnar hash tables find the distinct
pieces of a batch, and the distinct words in them. The symbols of all those
words lie in one flat array, and every round merges, in every word, the
adjacent pair that comes first in the merge list. Pairs are found by binary
search over the sorted keys of all merges.

``BpeCodec`` reads the JSON file of a ``tokenizers`` byte-pair model and gives
the ids that library gives (``add_special_tokens=False``, no truncation or
padding). It keeps nothing from one batch to the next.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNKS = regex.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
_MARK = "\ue000"  # private-use character that marks cuts; texts that hold it are cut by the pattern above
_GAP = "\u2028"  # a white-space character that joins pieces
RE2_WHITE = regex.sub(r"\\[ux]([0-9a-f]+)", r"\\x{\1}", WHITE)
SIGMA, SIGMA_LOW = "\u03a3", "\u03c3"
_NONE = np.iinfo(np.int32).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in set(plain) else chr(next(spare)) for b in range(256)]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start+1, ... of every run, one run after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def in_order(last: np.ndarray, count: np.ndarray) -> tuple[np.ndarray | slice, np.ndarray]:
    """Where the parts of each row lie, row after row, when those of the rows marked ``last`` stand behind all others."""
    if not last.any():
        return slice(None), count
    rows = np.r_[np.flatnonzero(~last), np.flatnonzero(last)]
    begin = np.empty(len(count), np.int64)
    begin[rows] = np.cumsum(count[rows]) - count[rows]
    return ragged(begin, count), count


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``max_bytes`` of text; a longer text has a range of its own."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + max_bytes, "right")))
        yield at, end
        at = end


class BpeCodec:
    """Encoder and decoder for one ``tokenizers`` JSON file with a byte-level BPE model."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        vocab = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        kind = spec["pre_tokenizer"]
        if kind["type"] == "ByteLevel":
            self.folds = False
            pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
        else:
            self.folds = True
            pattern = kind["pretokenizers"][0]["pattern"]["Regex"] + "|" + _GAP
        # The model's white space is Unicode's; the regex module's \s also holds four control characters.
        pattern = pattern.replace(r"[^\s", f"[^{WHITE}").replace(r"\s", f"[{WHITE}]").replace(r"\S", f"[^{WHITE}]")
        self._words = regex.compile(pattern)

        symbols = byte_symbols()
        self._first = np.array([vocab[s] for s in symbols], np.int64)
        self._last = np.array([vocab[s + self.suffix] for s in symbols], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left = np.array([vocab[a] for a, _ in pairs], np.int64)
        right = np.array([vocab[b] for _, b in pairs], np.int64)
        keys = left << 32 | right
        order = np.argsort(keys, kind="stable")
        self._keys, self._rank_of = keys[order], order.astype(np.int32)
        self._made = np.array([vocab[a + b] for a, b in pairs], np.int64)

        size = max([*vocab.values(), *self.special.values()]) + 1
        back = {s: b for b, s in enumerate(symbols)}
        self.token_bytes = [b""] * size
        for token, i in vocab.items():
            if token not in self.special:
                self.token_bytes[i] = bytes(back[c] for c in token.removesuffix(self.suffix) if c in back)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()

    # -- merging ---------------------------------------------------------

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a << 32 | b
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._rank_of[at], _NONE)

    def merge_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words`` (large strings, none null or empty) in one array, and how many each word has."""
        if not len(words):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
        raw = np.frombuffer(words.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        lengths = np.diff(offsets)
        ids = self._first[raw]
        last = np.cumsum(lengths) - 1
        ids[last] = self._last[raw[last]]
        rank = np.full(len(ids), _NONE, np.int32)
        rank[:-1] = self._ranks(ids[:-1], ids[1:])
        rank[last] = _NONE
        word = np.arange(len(words))
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(word):
            starts = np.cumsum(lengths) - lengths
            best = np.minimum.reduceat(rank, starts)
            over = best == _NONE
            if over.any():
                spread = np.repeat(over, lengths)
                done.append((word[over], lengths[over], ids[spread]))
                ids, rank = ids[~spread], rank[~spread]
                word, lengths, best = word[~over], lengths[~over], best[~over]
                if not len(word):
                    break
            hit = np.flatnonzero(rank == np.repeat(best, lengths))
            # In a run of one repeated symbol the pairs overlap: every other one is merged, from the left.
            fresh = np.r_[True, np.diff(hit) != 1]
            run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(hit)), 0))
            hit = hit[(np.arange(len(hit)) - run_start) % 2 == 0]
            ends_word = rank[hit + 1] == _NONE
            ids[hit] = self._made[rank[hit]]
            keep = np.ones(len(ids), bool)
            keep[hit + 1] = False
            closes = np.zeros(len(ids), bool)
            closes[np.cumsum(lengths) - 1] = True
            closes[hit[ends_word]] |= closes[hit[ends_word] + 1]
            changed = np.zeros(len(ids), bool)
            changed[hit] = True
            owner = np.repeat(np.arange(len(word)), lengths)
            lengths = lengths - np.bincount(owner[hit], minlength=len(word))
            ids, rank, closes, changed = ids[keep], rank[keep], closes[keep], changed[keep]
            changed[:-1] |= changed[1:]
            at = np.flatnonzero(changed)
            renewed = np.full(len(at), _NONE, np.int32)
            inner = ~closes[at]
            renewed[inner] = self._ranks(ids[at[inner]], ids[at[inner] + 1])
            rank[at] = renewed
        word = np.concatenate([d[0] for d in done])
        counts = np.concatenate([d[1] for d in done])
        flat = np.concatenate([d[2] for d in done])
        order = np.argsort(word)
        return flat[ragged((np.cumsum(counts) - counts)[order], counts[order])], counts[order]

    # -- pieces ----------------------------------------------------------

    def _split_words(self, pieces: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The words of all pieces in one array, and how many each piece has."""
        odd = pc.or_(pc.match_substring(pieces, _GAP), pc.match_substring(pieces, "<|"))
        if not self.folds:
            odd = pc.or_(odd, pc.match_substring_regex(pieces, f"^$|[{RE2_WHITE}]$|^[{RE2_WHITE}][{RE2_WHITE}]"))
        odd = odd.to_numpy(zero_copy_only=False)
        plain = pieces.filter(pa.array(~odd))
        # One search over all plain pieces, joined by a white-space character that then stands alone.
        found = pa.array(self._find(_GAP.join(plain.to_pylist())), pa.large_string())
        gap = pc.equal(found, _GAP).to_numpy(zero_copy_only=False)
        ends = np.r_[np.flatnonzero(gap), len(found)]
        count = np.zeros(len(pieces), np.int64)
        if len(plain):
            count[~odd] = np.diff(np.r_[-1, ends]) - 1
        cut = [self._split_odd(p) for p in pieces.filter(pa.array(odd)).to_pylist()]
        count[odd] = [len(c) for c in cut]
        words = pa.concat_arrays([found.filter(pa.array(~gap)), pa.array([w for c in cut for w in c], pa.large_string())])
        return words, in_order(odd, count)

    def _find(self, text: str) -> list[str]:
        if self.folds:  # lower case for each character by itself
            text = unicodedata.normalize("NFC", text).replace(SIGMA, SIGMA_LOW).lower()
        return self._words.findall(text)

    def _split_odd(self, piece: str) -> list[str]:
        """Words of one piece; special tokens written out in it stay whole."""
        parts = self._specials.split(piece) if self._specials else [piece]
        return [w for p in parts for w in ([p] if p in self.special else self._find(p)) if w != _GAP or not self.folds]

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``pieces`` in one array, and how many each piece has."""
        words, (order, per_piece) = self._split_words(pieces)
        words = words.dictionary_encode()
        known, code = words.dictionary, words.indices.to_numpy()
        flat, size = self.merge_words(known)
        for token, i in self.special.items():
            at = pc.index(known, token).as_py()
            if at >= 0:
                start = int(size[:at].sum())
                flat = np.r_[flat[:start], i, flat[start + size[at]:]]
                size[at] = 1
        code = code[order]
        start = np.cumsum(size) - size
        total = np.r_[0, np.cumsum(size[code])]
        ends = np.cumsum(per_piece)
        return flat.astype(np.uint32)[ragged(start[code], size[code])], total[ends] - total[ends - per_piece]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids (uint32) of all texts in one array, and each text's count. Null counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if self.folds:
            odd = np.zeros(len(texts), bool)
            plain = pc.ascii_split_whitespace(texts)
        else:  # a space after other white space is no place to cut
            odd = pc.or_(pc.match_substring(texts, _MARK), pc.match_substring_regex(texts, f"[{RE2_WHITE}] "))
            odd = odd.to_numpy(zero_copy_only=False)
            plain = pc.split_pattern(pc.replace_substring(texts.filter(pa.array(~odd)), " ", _MARK + " "), _MARK)
        count = np.zeros(len(texts), np.int64)
        count[~odd] = np.diff(plain.offsets.to_numpy())
        cut = [_CHUNKS.findall(t) for t in texts.filter(pa.array(odd)).to_pylist()]
        count[odd] = [len(c) for c in cut]
        pieces = pa.concat_arrays([plain.flatten().cast(pa.large_string()),
                                   pa.array([p for c in cut for p in c], pa.large_string())]).dictionary_encode()
        table, size = self._encode_pieces(pieces.dictionary)
        start = np.cumsum(size) - size
        order, per_text = in_order(odd, count)
        code = pieces.indices.to_numpy()[order]
        total = np.r_[0, np.cumsum(size[code])]
        ends = np.cumsum(per_text)
        return table[ragged(start[code], size[code])], total[ends] - total[ends - per_text]

    def decode(self, ids: np.ndarray) -> str:
        """Text of ``ids``; bytes that are no UTF-8 become replacement characters."""
        tokens = self.token_bytes
        return b"".join([tokens[i] for i in ids.tolist()]).decode("utf-8", "replace")
