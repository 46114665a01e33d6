"""Find credentials in whole texts.

Assignments, access key ids and long hex strings are found by their form.
Encoded candidates are decoded first and reported only if their structure
holds: private keys whose nested lengths fill the value exactly, and signed
tokens whose header names an algorithm. Keys may be wrapped over several lines,
have their line breaks written out, or lie in a PEM file that is encoded again.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.words import slices
from fleetlens.session import ship_package

FORMS = {
    "assign": re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]{32,}"),
}
KINDS = (*FORMS, "key", "signed")
MIN_VALUE, MIN_ACCESS = 8, 16
MAX_KEY_BYTES = 1 << 16  # several times the largest private keys in use; what claims to be larger is none

# A DER sequence starts with M in base64 and 30 in hex; the OpenSSH format starts with its own name.
PEM = re.compile(r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----((?:[^-]|-(?!----))++)-----END (?:[A-Z]+ )*PRIVATE KEY-----")
PEM_HEADER = re.compile(r"^[ \t]*[A-Za-z][A-Za-z0-9-]*:.*$", re.MULTILINE)
ENCODED_PEM = "LS0tLS1CRUdJTi"  # base64 of the first characters of a PEM file
BASE64 = re.compile(r"(?:(?<![A-Za-z0-9+/_-])|(?<=\\[nrt]))(?:M[A-Za-z0-9+/_-]{39}|b3BlbnNzaC1rZXktdjEA[A-Za-z0-9+/_-]{20}|" + ENCODED_PEM + ")")
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
# Line breaks may be written out as \n, as in JSON.
LINE_BREAK = re.compile(r"(?:[ \t]*(?:\r?\n|(?:\\+r)?\\+n))+[ \t]*")
HEX = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{62,}(?![0-9A-Fa-f])")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+")
OPENSSH = b"openssh-key-v1\0"
PASSWORD_SCHEMES = bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01")  # object ids of PKCS #5 and PKCS #12


def from_base64(text: str) -> bytes:
    """Decoded value of standard or URL-safe base64, with or without padding; empty if it is none."""
    text = re.sub(r"[\s=]", "", text).translate(str.maketrans("-_", "+/"))
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and values that fill ``data`` exactly, or None."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 128:
            n = size - 128
            if not 0 < n <= 4 or at + n > len(data):
                return None
            size, at = int.from_bytes(data[at:at + n]), at + n
        if at + size > len(data):
            return None
        items.append((tag, data[at:at + size]))
        at += size
    return items


def is_private_key(data: bytes) -> bool:
    """Whether the value is an OpenSSH key, or a DER sequence that holds key material after a version number or a password scheme."""
    if data.startswith(OPENSSH):
        names, at = [], len(OPENSSH)
        for _ in range(3):  # cipher, key derivation and its options
            size = int.from_bytes(data[at:at + 4])
            names.append(data[at + 4:at + 4 + size])
            at += 4 + size
        return at + 4 <= len(data) and names[0].isascii() and bool(names[0])
    outer = der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = der_items(outer[0][1])
    if not inner or len(inner) < 2:
        return False
    if inner[0][0] == 0x30:  # encrypted: scheme and wrapped key
        scheme = der_items(inner[0][1])
        return len(inner) == 2 and inner[1][0] == 4 and bool(scheme) and scheme[0][0] == 6 and scheme[0][1].startswith(PASSWORD_SCHEMES)
    if inner[0][0] != 2 or len(inner[0][1]) != 1:
        return False
    if inner[1][0] == 0x30:  # algorithm and wrapped key
        return len(inner) > 2 and inner[2][0] == 4 and bool(der_items(inner[1][1]))
    return inner[1][0] == 4 or len(inner) >= 6 and all(tag == 2 for tag, _ in inner)


def is_pem_key(body: str) -> bool:
    """Whether the text between the BEGIN and END of a PEM block is a private key; it may have header lines and escapes."""
    body = re.sub(r"\\+u00([0-9A-Fa-f]{2})", lambda m: chr(int(m[1], 16)), body)
    body = re.sub(r"\\+[nr]", "\n", body).replace("\\", "")
    data = from_base64(PEM_HEADER.sub("", body))
    if any("ENCRYPTED" in h for h in PEM_HEADER.findall(body)):  # whole cipher blocks, without a structure of their own
        return bool(data) and len(data) % 8 == 0
    return is_private_key(data)


def stated_size(data: bytes) -> int:
    """Length of a key by its own account, as far as ``data`` shows it; 0 if it gives none."""
    if data.startswith(OPENSSH):
        at = len(OPENSSH)
        for skip in (0, 0, 0, 4, 0):  # cipher, key derivation, its options; after the number of keys the public and the private one
            at += skip
            at += 4 + int.from_bytes(data[at:at + 4])
        return at
    if len(data) < 6 or data[0] != 0x30:
        return 0
    n = max(data[1] - 128, 0)
    return 2 + n + int.from_bytes(data[2:2 + n]) if 0 < n <= 4 else 2 + data[1] if not n else 0


class Base64Lines:
    """The base64 values of a text that run over several lines. Each line is looked for once, however many values may start in a run of them."""

    def __init__(self, text: str):
        self.text = text
        self.starts: list[int] = []
        self.stops: list[int] = []  # without padding
        self.ends: list[int] = []
        self.before: list[int] = []  # characters of the lines before each, and at last of all

    def read(self, at: int) -> None:
        """Read the run that starts at ``at``; padding ends it."""
        self.starts, self.stops, self.ends, self.before = [], [], [], [0]
        while line := BASE64_LINE.match(self.text, at):
            end = line.end()
            while end < len(self.text) and self.text[end] == "=" and end < line.end() + 2:
                end += 1
            self.starts.append(at)
            self.stops.append(line.end())
            self.ends.append(end)
            self.before.append(self.before[-1] + line.end() - at)
            gap = LINE_BREAK.match(self.text, end)
            if end > line.end() or not gap:
                return
            at = gap.end()

    def place(self, at: int) -> int:
        """Number of the line that starts at ``at``."""
        i = bisect_left(self.starts, at)
        if i == len(self.starts) or self.starts[i] != at:
            self.read(at)
            i = 0
        return i

    def reaching(self, first: int, size: int) -> int:
        """Number of the line with which the value from line ``first`` on has ``size`` bytes; one past the last if it never has."""
        return bisect_left(self.before, self.before[first] + -(-4 * size // 3), first + 1) - 1

    def value(self, first: int, last: int) -> str:
        return "".join(self.text[a:b] for a, b in zip(self.starts[first:last + 1], self.stops[first:last + 1], strict=True))


def may_hold_key(head: bytes) -> bool:
    """Whether a DER sequence may be a private key, as far as its first bytes show: what ``is_private_key`` asks of the first items."""
    inner = head[2 + (head[1] - 128 if head[1] > 128 else 0):]
    if len(inner) < 5 or inner[1] >= 128:
        return True
    if inner[0] == 0x30:  # encrypted: the scheme begins with its object id
        return inner[2] == 6
    if inner[0] != 2 or inner[1] != 1 or inner[3] not in (2, 4, 0x30):
        return False
    third = 5 + inner[4]
    return inner[3] == 4 or inner[4] >= 128 or third >= len(inner) or inner[third] == (4 if inner[3] == 0x30 else 2)


def encoded_key_end(lines: Base64Lines, at: int) -> int:
    """End of the private key, or of the PEM file with one, whose base64 starts at ``at``; 0 if there is none."""
    text, first = lines.text, lines.place(at)
    last = len(lines.starts) - 1
    if text.startswith(ENCODED_PEM, at):
        # The next file ends this one.
        last = next((i - 1 for i in range(first + 1, last + 1) if text.startswith(ENCODED_PEM, lines.starts[i])), last)
        value = lines.value(first, last)
        # Words on the lines below may have been taken along; they decode to something after the last block.
        decoded = from_base64(value[:-1] if len(value) % 4 == 1 else value).decode("latin-1")
        size = max((m.end() for m in PEM.finditer(decoded) if is_pem_key(m[1])), default=0)
        return lines.ends[lines.reaching(first, size)] if size else 0
    if text[at] == "M":
        head = lines.value(first, min(first + 2, last))[:120]
        head = from_base64(head[:len(head) // 4 * 4])
        size = stated_size(head)
        end = lines.reaching(first, size)
        if not 0 < size <= MAX_KEY_BYTES or end > last or not may_hold_key(head):
            return 0
        return lines.ends[end] if is_private_key(from_base64(lines.value(first, end))) else 0
    size, end = 0, first
    while True:  # an OpenSSH key shows its size piece by piece; one that is cut off is a key as well
        value = lines.value(first, end)
        size = stated_size(from_base64(value[:len(value) // 4 * 4]))
        if 3 * len(value) // 4 >= size or end == last or size > MAX_KEY_BYTES:
            return lines.ends[end] if is_private_key(from_base64(value)) else 0
        end = min(lines.reaching(first, size), last)


def is_signed_token(header: str, payload: str) -> bool:
    """Whether the header is a JSON object that names an algorithm, and the payload decodes."""
    try:
        found = json.loads(from_base64(header))
    except (ValueError, RecursionError):
        return False
    return isinstance(found, dict) and isinstance(found.get("alg"), str) and bool(from_base64(payload))


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """Start, place in ``KINDS`` and end of every secret, sorted; positions count characters."""
    spans = [(m.start(), 0, m.end()) for m in FORMS["assign"].finditer(text) if len(m[2]) >= MIN_VALUE]
    spans += [(m.start(), 1, m.end()) for m in FORMS["access"].finditer(text) if len(m[0]) >= MIN_ACCESS]
    spans += [(m.start(), 2, m.end()) for m in FORMS["hex"].finditer(text)]
    keys = [(m.start(), 3, m.end()) for m in PEM.finditer(text) if is_pem_key(m[1])]
    inside = list(keys)
    lines = Base64Lines(text)
    found, done = [], 0
    for m in BASE64.finditer(text):
        if m.start() >= done:  # within a key there is no other
            found.append((m.start(), end := encoded_key_end(lines, m.start())))
            done = max(done, end)
    found += [(m.start(), m.end()) for m in HEX.finditer(text) if len(m[0]) % 2 == 0 and is_private_key(bytes.fromhex(m[0]))]
    keys += [(start, 3, end) for start, end in found if end and not any(a <= start < b for a, _, b in inside)]
    signed = [(m.start(), 4, m.end()) for m in SIGNED.finditer(text) if is_signed_token(m[1], m[2])]
    return sorted(spans + keys + signed)


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` and ``spans``.

    ``spans`` lists every secret as kind:start:end, by start and then kind;
    ``base_sha256`` is the SHA-256 of such a list of the first three kinds. A
    null or empty text holds none. Only the two named columns are read.
    """
    ship_package(docs.sparkSession)
    names = [key, "n_assign", "n_access", "n_hex", "base_sha256", "spans"]

    def listed(spans: list[tuple[int, int, int]]) -> str:
        return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [find_secrets(t) for t in batch.column(1).to_pylist()]
            counts = [pa.array([sum(k == kind for _, k, _ in f) for f in found], pa.int64()) for kind in range(3)]
            base = [hashlib.sha256(listed([s for s in f if s[1] < 3]).encode()).hexdigest() for f in found]
            yield pa.record_batch([batch.column(0), *counts, pa.array(base, pa.string()), pa.array(map(listed, found), pa.string())], names=names)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(
        run, f"{key} {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping ones by a single mask. Nulls stay null."""
    ship_package(docs.sparkSession)
    at = docs.columns.index(text)

    def masked(value: str | None) -> str | None:
        out, done = [], 0
        for a, _, b in find_secrets(value) if value else []:
            if a >= done:
                out += [value[done:a], mask]
            done = max(done, b)
        return "".join(out) + value[done:] if out else value

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at)
            suspect = pc.fill_null(pc.match_substring_regex(
                texts, r"(?i:passw|secret|token|api_?key)|AKIA|[0-9a-fA-F]{32}|eyJ|PRIVATE KEY|M[A-Za-z0-9+/_-]{39}|b3BlbnNzaC1|LS0tLS1CRUdJTi"), False)
            fixed = pa.array([masked(t) for t in texts.filter(suspect).to_pylist()], texts.type)
            yield batch.set_column(at, text, pc.replace_with_mask(texts, suspect, fixed))

    return docs.mapInArrow(run, docs.schema)
