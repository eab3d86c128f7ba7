"""Decoding wearable export bodies with JVM-side expressions.

An export file is a JSON array of summary records. One known damage is a file
whose records are not wrapped in a list but followed by ``[]``; it is repaired
by dropping the ``[]`` and adding the brackets. Every record becomes a
``map<string,string>`` of its top-level fields: strings unquoted, numbers
exactly as written, nested values as compact JSON, null values absent.

Spark's JSON reader normalises numbers (``6.590`` becomes ``6.59``). To keep
them as written, number tokens outside string literals that it would change are
first wrapped in quotes behind a private-use marker, so the reader sees strings;
the marker is removed again after parsing. Only the text between string literals
is touched, so the contents of strings never change. Plain whole numbers, most of
all tokens, come back as written by themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORDS_TYPE = "array<map<string,string>>"
SAMPLES_TYPE = "map<string,string>"
JSON_OPTIONS = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}

# The private-use character that marks a number.
_MARK = "\ue000"
_NUMBER = r"(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
# What lies between two numbers to mark: string literals, whole numbers that are read as written, and plain
# text. The group is possessive, so the text is passed over once and long literals need no stack.
_BETWEEN = (
    r"\G((?:"
    r'"[^"\\]*"[^"\\0-9-]*'
    r'|(?:0|-?[1-9][0-9]{0,17}+)(?![0-9.eE]|\s*+:)[^"\\0-9-]*'
    r'|[^"\\0-9-]+'
    r"|-(?![0-9])"
    r'|\\["\\]?+'
    r'|"[^"\\]*(?:\\["\\]?+[^"\\]*)*+"'
    r")*+)"
)

# Where a body may hold a number that the JSON reader would read but change: a fraction that ends in 0, is long or tiny
# or follows many digits, an exponent, or a minus before 0. Text inside strings may match too, which costs time but
# changes nothing.
_CHANGED = (
    r"[.eE-][0-9+-](?:(?<=\..)(?:[0-9]*0(?![0-9])|[0-9]{7}|00|(?<=[0-9]{7}\..))"
    r"|(?<=[eE].)[0-9]*+\s*+[,}\]]|(?<=-0)\s*+[,}\]])"
)

# How a body reads: a JSON array, the repairable unwrapped form, empty, or neither.
KIND_ARRAY = "parsed"
KIND_REPAIRED = "repaired"
KIND_EMPTY = "empty"
KIND_FAILED = "failed"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once: an expression named in several branches is worked out in each."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _rstrip_ws(text: Column) -> Column:
    return F.regexp_replace(text, r"\s+$", "")


def is_repairable(body: Column | str) -> Column:
    """Unwrapped records followed by ``[]``: starts with '{' and, without
    trailing white space, ends with '[]'."""
    b = _col(body)
    return b.startswith("{") & _rstrip_ws(b).endswith("[]")


def repaired_text(body: Column | str) -> Column:
    """The body with the known damage repaired; other bodies unchanged."""
    b = _col(body)
    t = _rstrip_ws(b)
    fixed = F.concat(F.lit("["), F.substring(t, F.lit(1), F.length(t) - 2), F.lit("]"))
    return F.when(is_repairable(b), fixed).otherwise(b)


def protect_numbers(text: Column | str) -> Column:
    """Quote the number tokens outside string literals that the JSON reader would change, behind a marker."""
    return F.regexp_replace(_col(text), _BETWEEN + _NUMBER, f'$1"{_MARK}$2"')


def unprotect_value(value: Column) -> Column:
    """Undo :func:`protect_numbers` in one parsed field value."""
    nested = F.when(F.contains(value, F.lit(f'"{_MARK}')), F.regexp_replace(value, f'"{_MARK}([^"]*)"', "$1")).otherwise(value)
    return F.when(value.startswith(_MARK), F.regexp_replace(value, f"^{_MARK}", "")).otherwise(nested)


def _read_json(text: Column, schema: str, wrap: Callable[[Column], Column] = lambda t: t) -> Column:
    """``text`` read by Spark, numbers as written behind the marker where it would change them.

    Most bodies hold no such number and are read as they are. Those that cannot be read that way are
    tried again with their numbers quoted, which lets needless zeros in front pass.
    """
    plain = F.when(~text.rlike(_CHANGED), F.from_json(wrap(text), schema, JSON_OPTIONS))
    return F.coalesce(plain, F.from_json(wrap(protect_numbers(text)), schema, JSON_OPTIONS))


def parse_records(body: Column | str, fields: Sequence[str] | None = None) -> Column:
    """Records of a body as ``array<map<string,string>>``, or as structs of the given ``fields`` only.

    Null when the body is neither a JSON array nor repairable; an empty array
    for '' and for arrays without elements. With ``fields``, the values of all others are
    skipped instead of copied.
    """
    b = _col(body)
    text = repaired_text(b)
    kind = RECORDS_TYPE if fields is None else f"array<struct<{', '.join(f'`{f}`: string' for f in fields)}>>"

    def as_written(record: Column) -> Column:
        if fields is not None:
            return F.struct(*[unprotect_value(record[f]).alias(f) for f in fields])
        return F.transform_values(F.map_filter(record, lambda k, v: v.isNotNull()), lambda k, v: unprotect_value(v))

    # Inside one more array, anything before or after the body's own array breaks the parse.
    parsed = _read_json(text, f"array<{kind}>", lambda t: F.concat(F.lit("["), t, F.lit("]")))
    records = F.transform(
        F.filter(once(parsed, lambda p: F.when(F.size(p) == 1, F.get(p, F.lit(0)))), lambda m: m.isNotNull()), as_written
    )
    is_array = text.startswith("[") | text.rlike(r"^\s*\[")
    return F.when(b == "", F.array().cast(kind)).when(is_array, records)


def raw_records(body: Column | str) -> Column:
    """The elements of a readable body as compact JSON text, values as written, null fields included."""
    return F.transform(_read_json(repaired_text(body), "array<string>"), unprotect_value)


def body_kind(body: Column | str, records: Column | str) -> Column:
    """Class of a body given its parsed records: parsed, repaired, empty or failed."""
    b, r = _col(body), _col(records)
    return (
        F.when(r.isNull(), F.lit(KIND_FAILED))
        .when(F.size(r) == 0, F.lit(KIND_EMPTY))
        .when(is_repairable(b), F.lit(KIND_REPAIRED))
        .otherwise(F.lit(KIND_ARRAY))
    )


def fields_key(fields: Column | str) -> Column:
    """Order-independent, comparable form of a record's fields, for dedupe and grouping."""
    return F.sort_array(F.map_entries(_col(fields)))


def fields_text(fields: Column | str) -> Column:
    """:func:`fields_key` as JSON text: an exact string key that hashes fast in aggregations."""
    return F.to_json(fields_key(fields))


def sample_object(text: Column | str) -> Column:
    """An offset-keyed sample object as ``map<string,string>``; null if it is no JSON object."""
    t = _col(text)
    return F.when(F.ltrim(t).startswith("{"), F.from_json(t, SAMPLES_TYPE, JSON_OPTIONS))


def _object_defect(m: Column) -> Column:
    """:func:`sample_defect` of a present text from its :func:`sample_object`."""
    keys = F.map_keys(m)
    bad_key = F.exists(keys, lambda k: ~k.rlike(r"^-?[0-9]+\z") | k.try_cast("bigint").isNull())
    return (
        F.when(m.isNull(), F.lit("not_object"))
        .when(F.size(keys) != F.size(F.array_distinct(keys)), F.lit("repeated_key"))
        .when(bad_key, F.lit("bad_key"))
        .when(
            F.size(keys) != F.size(F.array_distinct(F.transform(keys, lambda k: k.try_cast("bigint")))),
            F.lit("repeated_key"),
        )
    )


def sample_defect(text: Column | str) -> Column:
    """Why a present sample object cannot be expanded, or null when it can.

    'repeated_key' when a key occurs twice, also when written differently
    (``15`` and ``015``), 'bad_key' for a key that is not an integer, 'not_object' when the text is no JSON object at all. Null values
    inside the object are fine; a missing text is not a defect.
    """
    t = _col(text)
    return F.when(t.isNotNull(), once(sample_object(t), _object_defect))


def sample_entries(text: Column | str, value_type: str = "int") -> Column:
    """Usable samples by whole-number offset (null values kept), null when the object is defective or missing."""

    def typed(m: Column) -> Column:
        by_offset = F.transform_values(F.transform_keys(m, lambda k, v: k.cast("bigint")), lambda k, v: v.try_cast(value_type))
        return F.when(_object_defect(m).isNull(), by_offset)

    return once(sample_object(text), typed)
