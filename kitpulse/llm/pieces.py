"""SentencePiece token ids of texts and back, with a Viterbi search batched in numpy.

Texts are cut where no piece can cross (before blanks and around line breaks), the
distinct parts of a batch are grouped by length, and all parts of one length advance
together: hashes of the substrings that end at a position are looked up among the
sorted hashes of the pieces, the best way to reach the position is a maximum over piece
lengths, and the length chosen is the backpointer.

In a unigram model the best way has the highest sum of scores. In a merge (BPE) model
the scores are ranks, whose sums mean nothing; there a piece may follow another only if
the merges leave the two apart. Merging a text gives the one segmentation whose
neighbours all stay apart, so exactly one way to each position is open and the ids are
those of the merges.

For the same reason a long part without a cut is searched in overlapping windows that
advance together: where two windows have a piece in common, the first up to it and the
second from it on have neighbours that stay apart throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK = "▁"
BASE = np.uint64(0x9E3779B97F4A7C15)
# Substrings looked up at once.
CELLS = 500_000
# Characters of a window, and how many it shares with the next.
WINDOW, SHARED = 288, 48
# Times that windows are moved to fit the path before them.
MOVES = 8
# Score of a character without a piece, below that of the worst piece; it becomes its UTF-8 bytes.
UNKNOWN_PENALTY = 10.0


class Numbers:
    """Numbers of 64-bit keys; -1 for any other key. Keys that share their slot of the table are searched for."""

    BITS = 20

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order].astype(np.int64)
        slots = self._slot(self.keys)
        self.place = np.full(1 << self.BITS, -1, np.int32)
        self.place[slots] = np.arange(len(keys))
        self.crowded = np.bincount(slots, minlength=1 << self.BITS) > 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * BASE >> np.uint64(64 - self.BITS)).astype(np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(keys.shape, -1, np.int64)
        slots = self._slot(keys)
        at = self.place[slots]
        maybe = np.nonzero(at >= 0)
        wanted, at = keys[maybe], at[maybe]
        shared = np.flatnonzero((self.keys[at] != wanted) & self.crowded[slots[maybe]])
        at[shared] = np.minimum(np.searchsorted(self.keys, wanted[shared]), len(self.keys) - 1)
        out[maybe] = np.where(self.keys[at] == wanted, self.values[at], -1)
        return out


class Merges:
    """Which pieces of a merge model stay apart when they meet.

    Every piece longer than a character is the merge of two others. Two neighbours stay
    apart unless, at some moment while they grew, the parts that touched would have
    merged first. Going back in time, the younger of the two is replaced by its part at
    the border until both are single characters. Pieces are numbered by rank, and all
    characters that occur in pieces must be pieces.
    """

    def __init__(self, names: list[str]):
        self.size = len(names)
        number = {name: i for i, name in enumerate(names)}
        halves = [
            (len(name), i, number[name[:at]], number[name[at:]])
            for i, name in enumerate(names)
            for at in range(1, len(name))
            if name[:at] in number and name[at:] in number
        ]
        length, whole, left, right = np.array(halves or [(0, 0, 0, 0)], np.int64).T
        self.merged = Numbers(self._pair(left, right), whole)
        # A character is older than every merge.
        self.age = np.where([len(name) > 1 for name in names], np.arange(self.size), -1)
        self.first, self.last = np.full((2, self.size), -1, np.int64)
        for size in np.unique(length):
            now = np.flatnonzero(length == size)
            made = now[self.apart(left[now], right[now], whole[now])]
            self.first[whole[made]], self.last[whole[made]] = left[made], right[made]

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left * self.size + right).astype(np.uint64)

    def apart(self, left: np.ndarray, right: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """True where ``left`` and ``right`` do not merge across their border, or not ``before`` that piece is made."""
        out = np.ones(len(left), bool)
        limit = np.full(len(left), self.size) if before is None else before
        at = np.arange(len(left))
        while len(at):
            merged = self.merged[self._pair(left, right)]
            crossed = (merged >= 0) & (merged < limit)
            out[at[crossed]] = False
            old, young = self.age[left], self.age[right]
            going = ~crossed & (np.maximum(old, young) >= 0)
            at, left, right, old, young = at[going], left[going], right[going], old[going], young[going]
            # Of equal merges the one further left comes first.
            back = old > young
            limit = np.where(back, old, young + 1)
            left, right = np.where(back, self.last[left], left), np.where(back, right, self.first[right])
        return out


@dataclass
class PieceTable:
    """Normal pieces by the hash of their characters, with ids and scores, and what decoding needs."""

    numbers: Numbers
    ids: np.ndarray
    scores: np.ndarray
    longest: int
    byte_ids: np.ndarray
    texts: pa.Array
    cuts: str | None
    merges: Merges | None


def prefix_hashes(points: np.ndarray) -> np.ndarray:
    """Rolling hashes of all prefixes of each column of code points."""
    out = np.zeros((points.shape[0] + 1, points.shape[1]), np.uint64)
    for i in range(points.shape[0]):
        out[i + 1] = out[i] * BASE + points[i].astype(np.uint64) + np.uint64(1)
    return out


def code_points(words: list[str]) -> np.ndarray:
    """One column of code points per word; all words have the same length."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1).T


def load_pieces(model: bytes) -> PieceTable:
    """The piece table of a serialized SentencePiece model with byte fallback."""
    source = sentencepiece.SentencePieceProcessor(model_proto=model)
    kept, byte_ids, texts = [], np.zeros(256, np.int32), []
    for i in range(source.get_piece_size()):
        piece = source.id_to_piece(i)
        if source.is_byte(i):
            value = int(piece[3:5], 16)
            byte_ids[value] = i
            texts.append(bytes([value]))
        elif source.is_control(i) or source.is_unknown(i) or source.is_unused(i):
            texts.append(b"")
        else:
            kept.append((-source.get_score(i), i, piece.replace(BLANK, " ")))
            texts.append(kept[-1][2].encode())
    # Numbers follow the scores, which in a merge model are the ranks.
    losses, ids, names = zip(*sorted(kept), strict=True)
    scores = -np.array(losses)
    merges = Merges(list(names)) if (scores == np.round(scores)).all() else None
    hashes, sizes = np.zeros(len(names), np.uint64), np.array([len(name) for name in names])
    for size in np.unique(sizes):
        alike = np.flatnonzero(sizes == size)
        hashes[alike] = prefix_hashes(code_points([names[i] for i in alike.tolist()]))[-1]
    # An unreachable piece is one that no merge makes.
    made = np.ones(len(names), bool) if merges is None else (merges.age < 0) | (merges.first >= 0)
    if any(" " in name.lstrip(" ") for name in names):
        cuts = None
    else:
        cuts = "" if any("\n" in name for name in names) else "\n"
    return PieceTable(
        Numbers(hashes[made], np.flatnonzero(made)),
        np.array(ids, np.int32),
        np.append(scores, scores.min() - UNKNOWN_PENALTY),
        int(sizes.max()),
        byte_ids,
        pa.array(texts, pa.binary()),
        cuts,
        merges,
    )


def best_paths(points: np.ndarray, table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """Piece numbers along the best path of every column, and the length of each; both stand where the piece ends.

    The number is -1 for a character without a piece, the length 0 where no piece ends.
    """
    size, columns = points.shape
    prefix = prefix_hashes(points)
    powers = np.cumprod(np.full(min(table.longest, size), BASE))[:, None]
    best = np.full((size + 1, columns), -np.inf)
    best[0] = 0
    back = np.zeros((size, columns), np.int64)
    # The piece that ends before each position: -1 at the start and for characters without one.
    last = np.full((size + 1, columns), -1, np.int64)
    for end in range(1, size + 1):
        starts = slice(end - 1, end - 1 - len(powers) if end > len(powers) else None, -1)
        piece = table.numbers[prefix[end] - prefix[starts] * powers[:end]]
        ways = best[starts] + table.scores[piece]
        ways[1:][piece[1:] < 0] = -np.inf
        if table.merges:
            before = last[starts]
            met = np.nonzero((piece >= 0) & (before >= 0))
            apart = table.merges.apart(before[met], piece[met])
            ways[tuple(axis[~apart] for axis in met)] = -np.inf
        back[end - 1] = ways.argmax(axis=0)
        best[end] = ways.max(axis=0)
        last[end] = piece[back[end - 1], np.arange(columns)]
    lengths = np.zeros((size, columns), np.int64)
    end, column = np.full(columns, size - 1), np.arange(columns)
    while len(column):
        lengths[end, column] = back[end, column] + 1
        end = end - lengths[end, column]
        column, end = column[end >= 0], end[end >= 0]
    return last[1:], lengths


def long_path(part: str, table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """The path of a part longer than a window, as :func:`best_paths` gives it for one column.

    Windows that have no piece in common with the path so far, as in repeated characters, are moved to
    where a piece of the path ends. If that does not help either, the rest is searched in one go.
    """
    points = code_points([part])
    numbers, lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
    begin, moves = 0, 0
    while len(numbers) < len(part):
        if not table.merges or moves > MOVES:
            return tuple(x[:, 0] for x in best_paths(points, table))
        starts = np.arange(begin, max(len(part) - SHARED, begin + 1), WINDOW - SHARED)
        full = starts[starts + WINDOW <= len(part)]
        paths = []
        for at in range(0, len(full), CELLS // WINDOW):
            block = full[at : at + CELLS // WINDOW]
            found = best_paths(points[block + np.arange(WINDOW)[:, None], 0], table)
            paths += zip(*(x.T for x in found), strict=True)
        paths += [tuple(x[:, 0] for x in best_paths(points[start:], table)) for start in starts[len(full) :].tolist()]
        for start, (number, length) in zip(starts.tolist(), paths, strict=True):
            shared = len(numbers) - start
            same = (lengths[start:] == length[:shared]) & (length[:shared] > 0) & (numbers[start:] == number[:shared])
            if start and not same.any():
                # The path's last pieces may still change, so a border further left is taken.
                begin = start + int(np.flatnonzero(lengths[start : start + SHARED // 2])[0]) + 1
                moves += 1
                break
            cut = int(same.argmax()) if start else 0
            numbers = np.concatenate((numbers[: start + cut], number[cut:]))
            lengths = np.concatenate((lengths[: start + cut], length[cut:]))
    return numbers, lengths


def as_ids(numbers: np.ndarray, points: np.ndarray, table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """The ids of piece ``numbers``, and how many each gives: -1 becomes the byte ids of its character."""
    sizes = np.ones(len(numbers), np.int64)
    lost = np.flatnonzero(numbers < 0)
    spelled = [table.byte_ids[list(chr(c).encode())] for c in points[lost]]
    sizes[lost] = [len(x) for x in spelled]
    out = np.repeat(np.where(numbers < 0, -1, table.ids[numbers]), sizes)
    if len(lost):
        out[out < 0] = np.concatenate(spelled)
    return out, sizes


def encode_parts(parts: list[str], table: PieceTable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids of all parts in one array, and where each part's begin and how many they are."""
    found, places, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]

    def keep(place: np.ndarray, numbers: np.ndarray, lengths: np.ndarray, points: np.ndarray) -> None:
        """Adds the ids of the paths in the columns, which belong to the parts at ``place``."""
        stops = lengths.T > 0
        ids, sizes = as_ids(numbers.T[stops], points.T[stops], table)
        found.append(ids)
        places.append(place)
        counts.append(np.add.reduceat(sizes, np.concatenate(([0], np.cumsum(stops.sum(axis=1))[:-1]))))

    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    order = np.argsort(sizes, kind="stable")
    short = order[sizes[order] <= WINDOW]
    for group in np.split(short, np.flatnonzero(np.diff(sizes[short])) + 1) if len(short) else []:
        step = max(1, CELLS // max(table.longest, int(sizes[group[0]])))
        for at in range(0, len(group), step):
            points = code_points([parts[i] for i in group[at : at + step].tolist()])
            keep(group[at : at + step], *best_paths(points, table), points)
    for i in order[len(short) :].tolist():
        keep(np.array([i]), *(x[:, None] for x in long_path(parts[i], table)), code_points([parts[i]]))
    place, size = np.concatenate(places), np.concatenate(counts)
    count, start = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    count[place], start[place] = size, np.cumsum(size) - size
    return np.concatenate(found), start, count


def cut_texts(texts: pa.Array, table: PieceTable) -> tuple[np.ndarray, list[str], np.ndarray]:
    """The distinct parts of a batch, the number of each part in order, and how many parts each text has."""
    whole = pc.binary_join_element_wise(pa.scalar(" "), pc.fill_null(texts, ""), "")
    full = pc.greater(pc.binary_length(pc.fill_null(texts, "")), 0)
    if table.cuts is None:
        split = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1), pa.int32()), whole)
    else:
        # A character that the batch does not hold marks the cuts.
        mark = next(c for c in map(chr, range(0xF0000, 0x110000)) if not pc.any(pc.match_substring(whole, c)).as_py())
        marked = pc.replace_substring(whole, " ", mark + " ")
        while pc.any(pc.match_substring(marked, f" {mark} ")).as_py():
            marked = pc.replace_substring(marked, f" {mark} ", "  ")
        if table.cuts == "\n":
            marked = pc.replace_substring(marked, "\n", f"{mark}\n{mark}")
        split = pc.split_pattern(marked, mark)
    flat, parent = pc.list_flatten(split), pc.list_parent_indices(split)
    real = pc.and_(pc.not_equal(flat, ""), pc.take(full, parent))
    coded = pc.filter(flat, real).dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary.to_pylist(), np.bincount(pc.filter(parent, real).to_numpy(), minlength=len(texts))


def encode_batch(texts: pa.Array, table: PieceTable) -> pa.ListArray:
    """Token ids of every text; null for null, none for empty texts."""
    uses, parts, held = cut_texts(texts, table)
    ids, starts, counts = encode_parts(parts, table)
    sizes = counts[uses]
    ends = np.concatenate(([0], np.cumsum(sizes)))
    out = np.empty(ends[-1], np.int32)
    for at in range(0, len(uses), CELLS):
        block = slice(at, at + CELLS)
        first, last = ends[at], ends[min(at + CELLS, len(uses))]
        out[first:last] = ids[np.repeat(starts[uses[block]] - ends[:-1][block], sizes[block]) + np.arange(first, last)]
    offsets = ends[np.concatenate(([0], np.cumsum(held)))].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(out), mask=texts.is_null())


def decode_batch(rows: pa.ListArray, table: PieceTable) -> pa.Array:
    """The text of every list of token ids; null for null. Control ids stand for nothing."""
    spelled = pc.take(table.texts, pc.list_flatten(rows))
    offsets = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(rows), 0).to_numpy()))).astype(np.int32)
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), spelled), b"")
    try:
        whole = joined.cast(pa.string())
    except pa.ArrowInvalid:
        whole = pa.array([b.decode("utf-8", "replace") for b in joined.to_pylist()], pa.string())
    return pc.if_else(rows.is_valid(), pc.replace_substring_regex(whole, r"\A ", ""), None)


def encode(text: Column, model: bytes) -> Column:
    """Token ids (array of int) of a text column; ``model`` is the content of a model file."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = load_pieces(model)
        for texts in batches:
            yield encode_batch(texts, table)

    return ids(text)


def decode(ids: Column, model: bytes) -> Column:
    """The texts of a column of token ids; null for null."""

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = load_pieces(model)
        for rows in batches:
            yield decode_batch(rows, table)

    return texts(ids)


def encode_and_decode(text: Column, model: bytes) -> Column:
    """Struct of ``token_ids`` and ``decoded``, the text that they give back.

    The same as :func:`encode` and :func:`decode` one after the other, in one Python process with one piece table.
    """

    @F.arrow_udf("struct<token_ids:array<int>,decoded:string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = load_pieces(model)
        for texts in batches:
            ids = encode_batch(texts, table)
            yield pa.StructArray.from_arrays([ids, decode_batch(ids, table)], names=["token_ids", "decoded"])

    return both(text)


def read_model(path: str) -> bytes:
    """The model file at a local ``path``, to hand to :func:`encode` and :func:`decode`."""
    with open(path, "rb") as file:
        return file.read()
