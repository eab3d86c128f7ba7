"""Made-up documents for the text operators' tests, odd ones included."""

from __future__ import annotations

import random
import re

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, words string, key string, counts int"
SYLLABLES = {
    "en": ["th", "ing", "er", "and", "ou", "sh", "ble", "of"],
    "fr": ["eau", "qu", "é", "oi", "le", "ez", "ment", "ç"],
}


def prose(rng: random.Random, lang: str, size: int) -> str:
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(size))


def row(doc_id, text, lang="en", source="s"):
    """A document with extra columns whose names operators might use themselves."""
    return (doc_id, text, lang, source, len(text) if text is not None else None, "x", None, 7)


ODD_TEXTS = [None, "", " \n\t", "one", "☃ ①", "ÉTÉ été", "a " * 40_000, "\x00\r\n;", "١٢٣ 456", "no\u00a0break"]


def plain_words(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
