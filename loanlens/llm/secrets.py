"""Secret scan: keyword automaton first, anchored patterns only at its hits, then embedded checksums.

Spans are code-point ranges of a text. Patterns work on UTF-8 bytes, where letter case means ASCII case only.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "github", "npm")

#: Keywords that a secret of each kind starts with; in lower case where the kind ignores case.
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS_WORDS = ("AKIA",)
GITHUB_WORDS = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_")
NPM_WORDS = ("npm_",)

#: Each kind's pattern, anchored at a keyword hit.
ANCHORED = {
    "assign": re.compile(
        rb"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE
    ),
    "access": re.compile(rb"AKIA[A-Z0-9]+"),
    "github": re.compile(rb"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
    "npm": re.compile(rb"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
}

HEX_LENGTH = 32
HEX_RUN = re.compile(rb"[0-9a-f]+")
#: Maps hexadecimal digits to "h" and other bytes to a blank, so that a long run becomes a plain keyword.
HEX_CLASS = bytes(0x68 if chr(b) in "0123456789abcdef" else 0x20 for b in range(256))

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum_holds(token: bytes) -> bool:
    """Whether the last six characters are the base-62 CRC-32 of the secret part before them."""
    secret, given = token[4:-6], token[-6:].decode()
    value, digits = zlib.crc32(secret), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits == given


def accepted(kind: str, match: re.Match[bytes]) -> bool:
    if kind == "assign":
        return len(match[2]) >= 8
    if kind == "access":
        return len(match[0]) >= 16
    return checksum_holds(match[0])


def keyword_automaton() -> ahocorasick.Automaton:
    found: dict[str, list[tuple[str, int]]] = {}
    for kind, words in (("assign", ASSIGN_WORDS), ("access", ACCESS_WORDS), ("github", GITHUB_WORDS), ("npm", NPM_WORDS)):
        for word in words:
            found.setdefault(word.lower(), []).append((kind, len(word)))
    automaton = ahocorasick.Automaton()
    for word, kinds in found.items():
        automaton.add_word(word, kinds)
    automaton.make_automaton()
    return automaton


def find_secrets(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """Spans as (start, rank of the kind in KINDS, end), sorted; leftmost and non-overlapping within a kind."""
    data = text.encode("utf-8", "surrogatepass")
    spans: list[tuple[int, int, int]] = []
    after = dict.fromkeys(KINDS, 0)  # where the last match of each kind ended
    for last, kinds in automaton.iter(data.lower().decode("latin-1")):
        for kind, length in kinds:
            start = last - length + 1
            if start >= after[kind] and (match := ANCHORED[kind].match(data, start)):
                after[kind] = match.end()
                if accepted(kind, match):
                    spans.append((start, KINDS.index(kind), match.end()))
    classes, start = data.translate(HEX_CLASS), 0
    while (start := classes.find(b"h" * HEX_LENGTH, start)) >= 0:
        end = HEX_RUN.match(data, start).end()
        spans.append((start, KINDS.index("hex"), end))
        start = end
    if spans and len(data) != len(text):  # bytes to code points
        chars = lambda end: len(data[:end].decode("utf-8", "surrogatepass"))
        spans = [(chars(a), kind, chars(b)) for a, kind, b in spans]
    return sorted(spans)


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = keyword_automaton()
    for batch in batches:
        rows = [find_secrets(text.as_py() or "", automaton) for text in batch.column("text")]
        base = [[span for span in spans if span[1] < 3] for spans in rows]
        counts = [pa.array([sum(s[1] == k for s in spans) for spans in base], pa.int64()) for k in range(3)]
        digests = pa.array([hashlib.sha256(_listed(spans).encode()).hexdigest() for spans in base], pa.string())
        listed = pa.array([_listed(spans) for spans in rows], pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *counts, digests, listed],
            names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
        )


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Per document: counts of the assignment, access-key and hexadecimal secrets, and all spans as text.

    ``spans`` lists kind:start:end in code points; ``base_sha256`` is the digest of the first three kinds' list, for
    comparing scans without storing positions. A null text counts as empty; repeated rows each get a row; other
    columns are not read.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", docs["text"].cast("string").alias("text")).mapInArrow(
        _scan,
        f"doc_id {id_type}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string",
    )
