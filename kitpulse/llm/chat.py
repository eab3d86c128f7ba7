"""Chat turns as token ids with a loss mask, and back.

A turn becomes: role mark, role, text mark, text, end mark. Marks are ids above the
vocabulary, which no text encodes to. Roles and texts are encoded apart from each other
and the marks put between them, so a token never spans two of them; where they begin
follows from the running sum of their lengths, and so does the mask over the texts to
learn. A conversation is its turns one after another.

As text, marks are strings. Where these or other tokenizers' control strings occur inside
a role or text, a backslash after their first character keeps them apart; one that has
backslashes there already gets one more, so taking one away gives the text back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitpulse.llm.secrets import load_encoding

MARKS = ("<|role|>", "<|text|>", "<|end|>")
CONTROL_STRINGS = (*MARKS, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
LEARNED_ROLES = ("assistant",)
_REST = "|".join(re.escape(s[1:]) for s in CONTROL_STRINGS)
PLAIN = re.compile(rf"([<\[])(\\*(?:{_REST}))")
ESCAPED = re.compile(rf"([<\[])\\(\\*(?:{_REST}))")
# The library's split pattern fails on longer runs of white space, so these are encoded in pieces.
LONG_GAP = re.compile(r"(\s{5000})")
TURN = "struct<token_ids:array<int>,loss_mask:array<boolean>>"
READ = "struct<role:string,pieces:array<struct<text:string,learned:boolean>>,chars:bigint>"
DIGEST = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def escape(text: str) -> str:
    """``text`` with every control string in it broken up."""
    return PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return ESCAPED.sub(r"\1\2", text)


def encode_texts(texts: list[str], encoding: tiktoken.Encoding) -> list[list[int]]:
    """Token ids of every text, control strings taken as ordinary text."""
    return [
        encoding.encode_ordinary(text) if not LONG_GAP.search(text) else [i for piece in LONG_GAP.split(text) for i in encoding.encode_ordinary(piece)]
        for text in texts
    ]


def assemble(roles: list[str], texts: list[str], encoding: tiktoken.Encoding) -> pa.StructArray:
    """Token ids and loss mask of a batch of turns."""
    first = encoding.n_vocab
    known = {role: encode_texts([escape(role)], encoding)[0] for role in set(roles)}
    coded = encode_texts([escape(text) for text in texts], encoding)
    # Segments in order: role mark, role, text mark, text, end mark.
    sizes = np.ones((len(roles), 5), np.int64)
    sizes[:, 1] = [len(known[role]) for role in roles]
    sizes[:, 3] = [len(ids) for ids in coded]
    starts = np.concatenate(([0], np.cumsum(sizes)))
    marks = starts[:-1].reshape(-1, 5)
    ids = np.full(starts[-1], -1, np.int32)
    ids[marks[:, ::2]] = first + np.arange(3)
    ids[ids < 0] = np.fromiter((i for role, text in zip(roles, coded, strict=True) for part in (known[role], text) for i in part), np.int32)
    learned = np.isin(roles, LEARNED_ROLES)
    steps = np.zeros(len(ids) + 1, np.int8)
    steps[marks[learned, 3]] += 1
    steps[marks[learned, 4]] -= 1
    offsets = pa.array(np.append(marks[:, 0], starts[-1]).astype(np.int32))
    mask = pa.array(np.cumsum(steps[:-1]).astype(bool))
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(offsets, pa.array(ids)), pa.ListArray.from_arrays(offsets, mask)], names=["token_ids", "loss_mask"]
    )


def read_turn(ids: np.ndarray, mask: np.ndarray, encoding: tiktoken.Encoding) -> dict:
    """Role and text of a turn from its ids, the text in pieces where the mask changes, and its length as formatted text."""
    first = encoding.n_vocab
    _, text_mark, end = np.flatnonzero(ids >= first)
    role = encoding.decode(ids[1:text_mark].tolist())
    edges = [text_mark + 1, *(np.flatnonzero(np.diff(mask[text_mark + 1 : end])) + text_mark + 2), end]
    pieces = [(encoding.decode(ids[a:b].tolist()), bool(mask[a])) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return {
        "role": unescape(role),
        "pieces": [{"text": unescape(text), "learned": learned} for text, learned in pieces],
        "chars": sum(map(len, MARKS)) + len(role) + sum(len(text) for text, _ in pieces),
    }


def format_turns(role: Column, text: Column, ranks: bytes) -> Column:
    """Struct of ``token_ids`` and ``loss_mask`` for a turn; ``ranks`` is the content of a tiktoken rank file.

    Null roles and texts count as empty. The mask covers the texts of LEARNED_ROLES.
    """

    @F.arrow_udf(TURN)
    def turns(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoding = load_encoding(ranks)
        for roles, texts in batches:
            yield assemble(roles.to_pylist(), texts.to_pylist(), encoding)

    return turns(F.coalesce(role, F.lit("")), F.coalesce(text, F.lit("")))


def read_turns(turn: Column, ranks: bytes) -> Column:
    """Role, text in pieces and formatted length of turns made by :func:`format_turns`."""

    @F.arrow_udf(READ)
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = load_encoding(ranks)
        kind = pa.struct([("role", pa.string()), ("pieces", pa.list_(pa.struct([("text", pa.string()), ("learned", pa.bool_())]))), ("chars", pa.int64())])
        for batch in batches:
            columns = [batch.field(name) for name in ("token_ids", "loss_mask")]
            rows = zip(*columns, strict=True)
            yield pa.array([read_turn(*(np.asarray(x.values) for x in row), encoding) for row in rows], kind)

    return read(turn)


class Conversation:
    """Running digests of a conversation whose turns arrive in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, role: str, pieces: list[dict], chars: int) -> None:
        self.turns += 1
        self.chars += chars
        self.all.update(f"{role}\n".encode())
        for piece in pieces:
            text = piece["text"].encode()
            self.all.update(text)
            if piece["learned"]:
                self.loss.update(text)
                self.loss_chars += len(piece["text"])
        self.all.update(b"\n")

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation the number of turns, digests of all text and of the text to learn, and the formatted length.

    ``turns`` has ``conv_id``, ``turn`` and what :func:`read_turns` gives. Turns with the same
    number stand in order of role and text, those without one first. A digest needs all turns
    of a conversation in order, so one task sees them, a batch at a time; the encoding before is
    spread by turn.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
        current = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current is None or current.conv_id != row["conv_id"]:
                    done += [current.row()] if current else []
                    current = Conversation(row["conv_id"])
                current.add(row["role"], row["pieces"], row["chars"])
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in done], schema)
        if current:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, current.row(), strict=True))], schema)

    rows = turns.select("conv_id", "turn", "role", "pieces", "chars").repartition("conv_id")
    return rows.sortWithinPartitions("conv_id", "turn", "role", "pieces").mapInArrow(digest, DIGEST)


def format_conversations(conversations: DataFrame, ranks: bytes) -> DataFrame:
    """``conv_id``, ``turn`` and the struct ``formatted`` (:func:`format_turns`) of every turn; other columns are ignored."""
    return conversations.select("conv_id", "turn", format_turns(F.col("role"), F.col("text"), ranks).alias("formatted"))


def formatted_digests(conversations: DataFrame, ranks: bytes) -> DataFrame:
    """Formats all conversations and returns the digests of what reads back from the token ids."""
    read = format_conversations(conversations, ranks).select("conv_id", "turn", read_turns(F.col("formatted"), ranks).alias("read"))
    return digest_conversations(read.select("conv_id", "turn", "read.*"))
