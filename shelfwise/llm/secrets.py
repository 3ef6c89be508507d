"""Secrets in documents: patterns, then structural confirmation of encoded keys and tokens.

Assignments to secret-like names, cloud access keys and long hexadecimal runs
are found by pattern.  Beside them, base64 and hexadecimal runs are decoded and
parsed: what starts anywhere in them counts as a secret only if its structure
holds, which is a private key whose nested lengths add up, or a signed token with
a readable header.  Random text in these alphabets is not reported.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import text_slices

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Runs that may hold an encoded key.
ENCODED = re.compile(r"([A-Za-z0-9+/_-]{32,})={0,2}")
_HEX_RUN = re.compile(r"[0-9a-fA-F]{32,}")
#: Encoded keys that are spread out: over lines of 48 digits or more, or as pairs of hexadecimal digits between colons.
SPREAD = (
    re.compile(r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{48,}+\r?\n[\x20\t]*)+[A-Za-z0-9+/_-]+"),
    re.compile(r"(?<![0-9a-fA-F:])[0-9a-fA-F]{2}(?::\s{0,99}[0-9a-fA-F]{2}){31,}"),
)
#: The middle part of what may be a signed token: encoded text between two dots, with more after it.
MIDDLE = re.compile(r"\.([A-Za-z0-9+/_-]++)(?=\.[A-Za-z0-9_-])")
_SIGNATURE = re.compile(r"[A-Za-z0-9_-]+"), re.compile(r"[A-Za-z0-9+/_-]+")
_DIGITS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-")
_JSON = json.JSONDecoder()
#: Private keys wrapped in lines between their marks; in JSON and source code, line breaks and slashes are escaped.
WRAPPED = re.compile(r"-----BEGIN ([A-Z ]*)PRIVATE KEY-----((?:[A-Za-z0-9+/=\s]++|\\++[nrt/\s])++)-----END \1PRIVATE KEY-----")
_BREAK = re.compile(r"\\+[nrt]?|\s")
#: Where a private key may start: a DER sequence of a one-byte integer and a number, bytes or a sequence, or OpenSSH's magic.
_KEY_START = re.compile(rb"\x30(?=(?:[\x00-\x7f]|\x81.|\x82..|\x83...|\x84....)\x02\x01.[\x02\x04\x30])|o(?=penssh-key-v1\0)", re.DOTALL)
KINDS = ("assign", "access", "hex", "private_key", "signed_token")

MIN_ASSIGNED, MIN_ACCESS = 8, 16
_INTEGER, _OCTETS, _SEQUENCE = 0x02, 0x04, 0x30


def der_item(data: bytes | memoryview, at: int) -> tuple[int, int, int] | None:
    """Tag of the DER value at a place, and start and end of its contents, or None."""
    if at + 2 > len(data):
        return None
    tag, size, at = data[at], data[at + 1], at + 2
    if size & 0x80:
        width = size & 0x7F
        size = int.from_bytes(data[at : at + width], "big")
        if not 1 <= width <= 4 or size < 0x80:
            return None
        at += width
    return (tag, at, at + size) if at + size <= len(data) else None


def der_items(data: bytes | memoryview) -> list[tuple[int, bytes | memoryview]] | None:
    """Tags and contents of DER values that fill ``data`` exactly, or None."""
    items, at = [], 0
    while at < len(data):
        if not (item := der_item(data, at)):
            return None
        tag, start, at = item
        items.append((tag, data[start:at]))
    return items


def is_private_key(data: bytes | memoryview) -> bool:
    """Whether the bytes are a private key: PKCS#1, PKCS#8 or SEC 1 in DER, or OpenSSH's format."""
    if data[: len(magic := b"openssh-key-v1\0")] == magic:
        at = len(magic)
        for _ in range(3):  # cipher, key derivation and its options, each after its length
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        return at + 4 < len(data)
    outer = der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != _SEQUENCE:
        return False
    parts = der_items(outer[0][1]) or []
    tags = [tag for tag, _ in parts]
    if tags[:1] != [_INTEGER] or len(parts[0][1]) != 1:
        return False
    rsa = len(tags) >= 9 and tags[:9] == [_INTEGER] * 9
    dsa = tags == [_INTEGER] * 6 and parts[0][1] == b"\0" and all(len(number) >= 16 for _, number in parts[1:])
    wrapped = tags[1:3] == [_SEQUENCE, _OCTETS] and bool(der_items(parts[1][1]))
    curve = tags[1:2] == [_OCTETS] and len(parts[0][1]) == 1 and parts[0][1] == b"\1" and len(parts[1][1]) >= 20
    return rsa or dsa or wrapped or curve


def header_start(run: str) -> int | None:
    """Where in a run of base64 digits a JSON object starts that names an algorithm and ends with the run, or None."""
    for shift in range(4):
        # Latin-1 keeps the places of the bytes; JSON's own signs are ASCII.
        data = (decode_base64(run[shift:]) or b"").decode("latin-1")
        at = data.find("{")
        while at >= 0:
            if at % 3 == 0:  # only there does a byte start with a digit
                try:
                    header, end = _JSON.raw_decode(data, at)
                except (ValueError, RecursionError):
                    header, end = None, at
                if isinstance(header, dict) and isinstance(header.get("alg"), str) and not data[end:].strip():
                    return shift + at // 3 * 4
            at = data.find("{", at + 1)
    return None


def signed_tokens(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of signed tokens: three encoded parts of which the first two are JSON objects, the first naming an algorithm."""
    for m in MIDDLE.finditer(text):
        try:
            body = json.loads(decode_base64(m[1]) or b"")
        except (ValueError, RecursionError):
            continue
        start = m.start()
        while start and text[start - 1] in _DIGITS:
            start -= 1
        if isinstance(body, dict) and (at := header_start(text[start : m.start()])) is not None:
            # A slash ends the signature, unless the token is written in the alphabet that has it.
            plain = any(c in "+/" for c in text[start + at : m.end()])
            yield start + at, _SIGNATURE[plain].match(text, m.end() + 1).end()


def decode_base64(text: str) -> bytes | None:
    plain = re.sub(r"\s", "", text).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def key_spans(data: bytes) -> Iterator[tuple[int, int]]:
    """Start and end of every private key in the bytes; OpenSSH's format is taken to go on to their end."""
    view = memoryview(data)
    for m in _KEY_START.finditer(data):
        item = der_item(data, m.start()) if data[m.start()] == _SEQUENCE else (0, 0, len(data))
        if item and is_private_key(view[m.start() : item[2]]):
            yield m.start(), item[2]


def inner_keys(data: bytes) -> Iterator[tuple[int, int]]:
    """Start and end of every private key in decoded bytes, also of those encoded once more in what decodes to text."""
    yield from key_spans(data)
    if data.isascii() or b"PRIVATE KEY-----" in data:
        yield from private_keys(data.decode("latin-1"))


def encoded_keys(run: str) -> Iterator[tuple[int, int]]:
    """Start and end of every private key in a run of base64 or hexadecimal digits, at whichever digit it starts."""
    for shift in range(4):
        whole = len(run) - ((len(run) - shift) % 4 == 1)  # a single last digit holds no byte
        data = decode_base64(run[shift:whole]) or b""
        for start, end in inner_keys(data):
            if start % 3 == 0 or data[start] == ord("-"):  # only at every third byte does a digit start one; marks may share it
                yield shift + start * 4 // 3, shift - (-end * 4 // 3)
    for m in _HEX_RUN.finditer(run):
        for first in (m.start(), m.start() + 1):
            for start, end in inner_keys(bytes.fromhex(run[first : m.end() - (m.end() - first) % 2])):
                yield first + 2 * start, first + 2 * end


def private_keys(text: str) -> list[tuple[int, int]]:
    """Start and end of the private keys, by start; a key inside another's encoding is part of it."""
    found = [m.span() for m in WRAPPED.finditer(text) if is_private_key(decode_base64(_BREAK.sub("", m[2])) or b"")]
    for m in ENCODED.finditer(text):
        # Padding belongs to a key that ends with the run.
        found += [(m.start() + a, m.end() if b == len(m[1]) else m.start() + b) for a, b in encoded_keys(m[1])]
    for pattern in SPREAD:
        for m in pattern.finditer(text):
            places = [i for i in range(*m.span()) if text[i] != ":" and not text[i].isspace()]
            found += [(places[a], places[b - 1] + 1) for a, b in encoded_keys("".join(text[i] for i in places))]
    outer: list[tuple[int, int]] = []
    for start, end in sorted(found, key=lambda span: (span[0], -span[1])):
        if not outer or start >= outer[-1][1]:
            outer.append((start, end))
    return outer


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Start, end (exclusive) and kind of every secret, by start, then kind in the order of KINDS."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    found += [(*span, "signed_token") for span in signed_tokens(text)]
    found += [(*span, "private_key") for span in private_keys(text)]
    return sorted(set(found), key=lambda span: (span[0], KINDS.index(span[2]), span[1]))


def redact(text: str, spans: list[tuple[int, int, str]], mark: str = "[{}]") -> str:
    """Replace each span by its kind in brackets; overlapping spans become one mark."""
    out, end = [], 0
    for start, stop, kind in spans:
        if start >= end:
            out += [text[end:start], mark.format(kind)]
        end = max(end, stop)
    return "".join([*out, text[end:]])


def scan_secrets(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets of every row: ``key`` and ``secrets``, an array of (start, end, kind) in code points.

    A missing or empty text has no secrets.  Every row is returned.
    """
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, text):
            spans = [[dict(zip(("start", "end", "kind"), s, strict=True)) for s in find_secrets(t.decode())] for t in texts]
            yield pa.RecordBatch.from_pydict({key: rows.column(key), "secrets": pa.array(spans, spans_type)})

    fields = f"`{key}` {df.schema[key].dataType.simpleString()}, secrets array<struct<start:int,end:int,kind:string>>"
    return df.select(key, text).mapInArrow(scan, fields)


def redact_texts(df: DataFrame, text: str = "text", chars: str = "n_chars") -> DataFrame:
    """All rows and columns of ``df``, with the secrets in ``text`` replaced by their kinds in brackets.

    A missing text stays missing.  A column ``chars``, where there is one, follows the new length of changed texts.
    """

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, text):
            found = {i: redact(t, spans) for i, t in enumerate(t.decode() for t in texts) if (spans := find_secrets(t))}
            for name, value in ((text, found), (chars, {i: len(t) for i, t in found.items()})):
                if found and name in rows.schema.names:
                    at = rows.schema.get_field_index(name)
                    values = [value.get(i, x) for i, x in enumerate(rows.column(name).to_pylist())]
                    rows = rows.set_column(at, rows.schema.field(at), pa.array(values, rows.schema.field(at).type))
            yield rows

    return df.mapInArrow(clean, df.schema)


def document_secrets(documents: DataFrame) -> DataFrame:
    """Counts and places of the secrets in every document, for audits that must not copy the secrets themselves."""
    found = scan_secrets(documents)
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    by_pattern = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        *(count(kind) for kind in KINDS),
        F.sha2(places(by_pattern), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"),
    )
