"""Secret patterns against a plain reading of their rules, and structural confirmation of made-up keys."""

from __future__ import annotations

import base64
import hashlib
import json
import random
import re

from shelfwise.llm.secrets import document_secrets, find_secrets, redact, redact_texts
from tests.llm.rows import documents, odd_texts

# All keys, tokens and passwords here are made up for the tests.


def der(tag: int, body: bytes) -> bytes:
    size = len(body)
    head = bytes([size]) if size < 128 else bytes([0x80 | (n := (size.bit_length() + 7) // 8)]) + size.to_bytes(n, "big")
    return bytes([tag]) + head + body


def number(seed: int, size: int) -> bytes:
    return der(2, b"\x11" + random.Random(seed).randbytes(size))


RSA = der(0x30, b"\x02\x01\x00" + b"".join(number(i, 60) for i in range(8)))
WRAPPED = der(0x30, b"\x02\x01\x00" + der(0x30, der(6, b"\x2a\x86\x48") + b"\x05\x00") + der(4, RSA))
part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
TOKEN = f"{part({'alg': 'HS256', 'typ': 'JWT'})}.{part({'sub': 'someone', 'n': 12345})}.{'Ab3_' * 8}"


def kinds(text: str) -> list[str]:
    return [kind for _, _, kind in find_secrets(text)]


def test_encoded_keys_are_confirmed_by_their_structure():
    for key in (RSA, WRAPPED):
        text = base64.b64encode(key).decode()
        assert kinds(f"key {text} end") == ["private_key"]
        wrapped = "\n".join(text[i : i + 64] for i in range(0, len(text), 64))
        assert "private_key" in kinds(f"-----BEGIN PRIVATE KEY-----\n{wrapped}\n-----END PRIVATE KEY-----")
        assert set(kinds(f"hex {key.hex()}")) == {"hex", "private_key"}
        broken = base64.b64encode(key[:9] + b"\x55" + key[10:-3]).decode()
        assert kinds(f"key {broken} end") == []
    assert kinds(f"Bearer {TOKEN}") == ["signed_token"]
    assert kinds("x.y.z " + "ey" + "Q" * 60 + ".abc.def") == []
    assert kinds(base64.b64encode(random.Random(1).randbytes(300)).decode()) == []


def test_tokens_are_found_whatever_their_header_and_surroundings():
    body, signature = part({"sub": "someone"}), "Ab3_" * 8
    for header in ({"alg": "HS256"}, {"alg": "none"}, {"alg": "RS256", "jwk": {"alg": "x"}}):
        token = f"{part(header)}.{body}.{signature}"
        for before, after in (("Bearer ", ""), ("https://example.io/v/", "/next"), ("monkey.key_", ". Next"), ("a.b.", "=")):
            assert find_secrets(before + token + after) == [(len(before), len(before) + len(token), "signed_token")]
    assert kinds(f"{part({'typ': 'JWT'})}.{body}.{signature}") == []
    assert kinds(f"{part({'alg': 'HS256'})}.{signature}.{body}") == []


def test_keys_are_found_wherever_they_start_in_a_run():
    openssh = b"openssh-key-v1\0" + b"\0\0\0\4none" * 2 + b"\0\0\0\0" + b"\0\0\0\1" + bytes(range(90))
    for key in (RSA, WRAPPED, openssh):
        text = base64.b64encode(key).decode().rstrip("=")
        for before in ("", "/", "io/v/", "https://example.io/keys/", "KEY-----"):
            for after in ("", ".", ". Next", "...", " end"):
                (start, end, kind), = find_secrets(before + text + after)
                assert (before + text + after)[start:end].endswith(text) and kind == "private_key"
        if key != openssh:
            assert find_secrets(f"a/{text}/b") == [(2, 2 + len(text), "private_key")]
            assert "private_key" in kinds(f"ab0{key.hex()}f")


def test_keys_with_escaped_line_breaks_are_found():
    text = base64.b64encode(WRAPPED).decode()
    lines = "\n".join(["-----BEGIN PRIVATE KEY-----", *(text[i : i + 64] for i in range(0, len(text), 64)), "-----END PRIVATE KEY-----", ""])
    for value in (lines, lines.replace("\n", "\r\n"), json.dumps(lines)[1:-1], json.dumps(lines)[1:-1].replace("/", "\\/")):
        stored = json.dumps({"type": "service_account", "private_key": value})
        assert re.fullmatch(r'\{"type": "service_account", "private_key": "\[private_key\][\\rn]*"\}', redact(stored, find_secrets(stored)))


def plain(text: str) -> list[tuple[int, int, str]]:
    keyword = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
    rules = [("assign", keyword + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8), ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32)]
    found = [(m.start(), m.end(), k) for k, rule, group, least in rules for m in re.finditer(rule, text) if len(m[group]) >= least]
    return sorted(found, key=lambda s: (s[0], ["assign", "access", "hex"].index(s[2])))


def test_patterns_and_digests_match_their_rules(spark):
    rng = random.Random(4)
    bits = ["password", "PassWd", "secret", "tokEn", "toKen", "api_key", "ApiKey", ":", "=", " ", "  ", '"', "'", "abc", "hunter2hunter2", "AKIA",
            "ABCD1234", "0123456789abcdef", "é🙂", "\n", "deadbeef" * 4]
    texts = odd_texts() + ["".join(rng.choices(bits, k=40)) for _ in range(300)]
    got = {r.doc_id: r for r in document_secrets(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        spans = plain(text or "")
        joined = ",".join(f"{k}:{s}:{e}" for s, e, k in spans)
        assert got[i].base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert [got[i].n_assign, got[i].n_access, got[i].n_hex] == [sum(k == kind for *_, k in spans) for kind in ("assign", "access", "hex")]


def test_redaction_removes_every_secret_and_nothing_else(spark):
    text = f"é before password: hunter2hunter2 middle {TOKEN} after"
    assert redact(text, find_secrets(text)) == "é before [assign] middle [signed_token] after"
    rows = redact_texts(documents(spark, [None, "", text, "plain"])).collect()
    clean = "é before [assign] middle [signed_token] after"
    assert {r.doc_id: (r.text, r.n_chars, r.lang) for r in rows} == {0: (None, None, "en"), 1: ("", 0, "en"), 2: (clean, len(clean), "en"), 3: ("plain", 5, "en")}


def test_keys_are_found_in_whatever_encodes_them():
    dsa = der(0x30, b"\x02\x01\x00" + b"".join(number(i, 40) for i in range(5)))
    for key in (RSA, WRAPPED, dsa):
        text = base64.b64encode(key).decode()
        lines = "\n".join(text[i : i + 64] for i in range(0, len(text), 64))
        marked = f"-----BEGIN PRIVATE KEY-----\n{lines}\n-----END PRIVATE KEY-----\n"
        twice = base64.b64encode(marked.encode()).decode()
        colons = key.hex(":")
        for found in (marked.strip(), twice, base64.b64encode(twice.encode()).decode(), marked.strip().encode().hex(), lines, colons, colons.upper()):
            spans = [(a, b) for a, b, kind in find_secrets(f"data {found} end") if kind == "private_key"]
            # The last digits may stand for the line break after the marks, or be padding.
            assert len(spans) == 1 and spans[0][0] == 5 and 0 <= 5 + len(found) - spans[0][1] <= 6, (found[:60], spans)
    noise = random.Random(8)
    for text in (base64.b64encode(noise.randbytes(900)).decode(), noise.randbytes(300).hex(":"), base64.b64encode(b"plain words, " * 30).decode()):
        assert kinds(text) == kinds("\n".join(text[i : i + 64] for i in range(0, len(text), 64))) == []
