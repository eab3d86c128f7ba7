"""Secrets in documents: assignments, access keys and hex runs, and strings that a tokenizer finds random.

Natural words and identifiers fall into few long tokens, random strings into many
short ones. Known digests and identifiers are taken out of a long string first, then
the numbers and words between its separators, as paths and titles have them. If what is
left is long enough and has few characters per token, the string is taken for a secret.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LONG = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Digests (hex of the usual lengths, or base64 after the name of the method) and UUIDs.
KNOWN = re.compile(
    r"(?<![A-Za-z0-9])(?:(?:[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128}"
    r"|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12})(?![A-Za-z0-9])"
    r"|sha256-[A-Za-z0-9+/]{43}=|sha384-[A-Za-z0-9+/]{64}|sha512-[A-Za-z0-9+/]{86}==)"
)
# Numbers and words, the latter in one case but for the first letter.
PLAIN_PART = re.compile(r"[0-9]+|[A-Za-z]?[a-z]*|[A-Z]+")
SEPARATORS = re.compile(r"[+/_=-]+")
# Characters that are neither, from which on a string can be a secret.
LEAST = 14
# Random letters and digits run to fewer characters per token than this.
CHARS_PER_TOKEN = 2.0
# Split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPANS = "array<struct<kind:int,start:int,end:int>>"


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a tiktoken rank file, given its content."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def is_random(string: str, encoding: tiktoken.Encoding) -> bool:
    """Whether a long string of letters, digits and separators looks like a random one."""
    parts = [p for p in SEPARATORS.split(KNOWN.sub("/", string)) if not PLAIN_PART.fullmatch(p)]
    size = sum(map(len, parts))
    return size >= LEAST and size < CHARS_PER_TOKEN * sum(len(encoding.encode_ordinary(p)) for p in parts)


def find_secrets(text: str | None, encoding: tiktoken.Encoding) -> list[tuple[int, int, int]]:
    """Sorted (start, kind, end) of every secret; ``kind`` indexes KINDS, the end is exclusive."""
    if not text:
        return []
    found = []
    lowered = text.lower()
    if any(word in lowered for word in ("passw", "secret", "token", "api")):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if max(map(len, text.split()), default=0) >= 20:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text) if len(m[0]) >= 24]
        taken = sorted((start, end) for start, _, end in found)
        at = 0
        for m in LONG.finditer(text):
            while at < len(taken) and taken[at][1] <= m.start():
                at += 1
            if (at == len(taken) or taken[at][0] >= m.end()) and is_random(m[0], encoding):
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def secret_spans(text: Column, ranks: bytes) -> Column:
    """Spans of all secrets in a text by start and kind; none for null texts.

    ``ranks`` is the content of a tiktoken rank file, so executors need no file.
    """

    @F.arrow_udf(SPANS)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = load_encoding(ranks)
        kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
        for texts in batches:
            found = (find_secrets(t.as_py(), encoding) for t in texts)
            yield pa.array([[{"kind": k, "start": s, "end": e} for s, k, e in spans] for spans in found], kind)

    return spans(text)


def read_ranks(path: str) -> bytes:
    """The rank file at a local ``path``, to hand to :func:`secret_spans`."""
    with open(path, "rb") as file:
        return file.read()


def mask_secrets(documents: DataFrame, ranks: bytes, mask: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by ``mask`` and ``n_chars``, if there, brought up to date.

    Texts without secrets stay as they are; overlapping spans are masked as one.
    """

    @F.arrow_udf("string")
    def masked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = load_encoding(ranks)
        for texts in batches:
            yield pa.array([mask_text(t.as_py(), encoding, mask) for t in texts], pa.string())

    out = documents.withColumn("text", masked(F.col("text")))
    if "n_chars" in documents.columns:
        was = dict(documents.dtypes)["n_chars"]
        out = out.withColumn("n_chars", F.coalesce(F.length("text").cast(was), "n_chars"))
    return out


def mask_text(text: str | None, encoding: tiktoken.Encoding, mask: str) -> str | None:
    spans = find_secrets(text, encoding)
    if not spans:
        return text
    parts, done = [], 0
    for start, _, end in spans:
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join([*parts, text[done:]])
