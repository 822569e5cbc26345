"""Strict JSON decoding of a binary column, in Arrow batches.

This is the only Python code that runs per row. ``from_json`` is too permissive: it ignores trailing
text after the first value, reformats numbers, and does not distinguish the string ``"5.9"`` from
the number ``5.9``, although only the latter is a valid passenger count.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Mapping
from decimal import Decimal
from functools import partial
from typing import Any, NamedTuple, NoReturn

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Serialize this module with each task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_INTEGER_PATTERN = re.compile(r"[+-]?[0-9]+")
_SURROGATE_PATTERN = re.compile("[\ud800-\udfff]")
_DELIMITER_PATTERN = re.compile(r"[ \t\n\r]*([\[\]{},:]?)")


class DecodeError(Exception):
    """Raised when a message or one of its values fails parsing or validation."""


class _RawNumber(str):
    """The original text of a JSON number."""


class _Delimiter(str):
    """A JSON bracket or separator."""


class Reader(NamedTuple):
    """Converts one JSON value (``None`` if null or missing), or raises :class:`DecodeError`."""

    arrow_type: pa.DataType
    convert: Callable[[Any], Any]


def decode(value: Column | str, reader: Reader) -> Column:
    """Decode a binary column; return null unless the value is a single UTF-8 JSON document that ``reader`` accepts."""

    def decode_or_none(raw: bytes | None, parser: json.JSONDecoder) -> Any:
        try:
            return _decode_message(raw, parser, reader)
        except DecodeError:
            return None

    return _make_decode_udf(decode_or_none, reader.arrow_type)(value)


def decode_error_reason(value: Column | str, reader: Reader) -> Column:
    """Return a short reason why :func:`decode` fails, or null on success. The reason never includes payload data."""

    def get_error_reason(raw: bytes | None, parser: json.JSONDecoder) -> str | None:
        try:
            _decode_message(raw, parser, reader)
        except DecodeError as error:
            return str(error)
        return None

    return _make_decode_udf(get_error_reason, pa.string())(value)


def struct_reader(field_readers: Mapping[str, Reader]) -> Reader:
    """Build a reader that converts a JSON object to a struct of the given fields.

    Unknown fields are ignored. For duplicate keys, the last value is used.
    """
    converters = [(name, reader.convert) for name, reader in field_readers.items()]

    def convert(value: Any) -> tuple:
        if type(value) is not dict:
            raise DecodeError("not an object")
        fields = []
        for name, convert_field in converters:
            try:
                fields.append(convert_field(value.get(name)))
            except DecodeError as error:
                raise DecodeError(f"{name}: {error}") from None
        return tuple(fields)

    return Reader(
        pa.struct({name: reader.arrow_type for name, reader in field_readers.items()}),
        convert,
    )


def array_reader(reader: Reader) -> Reader:
    """Build a reader for a JSON array whose elements must all be accepted by ``reader``."""
    return Reader(
        pa.list_(reader.arrow_type),
        lambda value: (
            [reader.convert(x) for x in value]
            if type(value) is list
            else _raise_decode_error("not a list")
        ),
    )


def struct_reader_with_extras(
    field_readers: Mapping[str, Reader], extras_field: str
) -> Reader:
    """Like :func:`struct_reader`, but collect unknown non-null fields as strings in a map named ``extras_field``.

    Unknown fields never cause a decode error: unpaired surrogates in them remain escaped.
    """
    base_reader = struct_reader(field_readers)

    def convert(value: Any) -> tuple:
        fields = base_reader.convert(value)
        unknown = [
            (name, value[name])
            for name in value
            if name not in field_readers and value[name] is not None
        ]
        extras = {
            _escape_surrogates(name): _escape_surrogates(
                item if type(item) is str else _serialize_json(item)
            )
            for name, item in unknown
        }
        return *fields, list(extras.items())

    return Reader(
        pa.struct(
            [*base_reader.arrow_type, (extras_field, pa.map_(pa.string(), pa.string()))]
        ),
        convert,
    )


def with_fallback(reader: Reader, fallback: Any) -> Reader:
    """Wrap ``reader`` to return ``fallback`` for an invalid value instead of rejecting the whole document."""

    def convert(value: Any) -> Any:
        try:
            return reader.convert(value)
        except DecodeError:
            return fallback

    return Reader(reader.arrow_type, convert)


def _make_decode_udf(
    decode_row: Callable[[bytes | None, json.JSONDecoder], Any], arrow_type: pa.DataType
) -> Callable:
    def decode_json(values: pa.Array) -> pa.Array:
        parser = json.JSONDecoder(
            parse_int=_RawNumber,
            parse_float=_RawNumber,
            parse_constant=lambda _: _raise_decode_error("not JSON"),
        )
        return pa.array(
            [decode_row(raw, parser) for raw in values.to_pylist()], arrow_type
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in every filter on its result.
    return F.arrow_udf(decode_json, from_arrow_type(arrow_type)).asNondeterministic()


def _decode_message(raw: bytes | None, parser: json.JSONDecoder, reader: Reader) -> Any:
    if raw is None:
        raise DecodeError("no value")
    try:
        return reader.convert(_parse(raw.decode(), parser))
    except UnicodeError:
        raise DecodeError("not UTF-8") from None
    except json.JSONDecodeError:
        raise DecodeError("not JSON") from None


def _parse(text: str, parser: json.JSONDecoder) -> Any:
    try:
        return parser.decode(text)
    except RecursionError:
        return _parse_iteratively(text, parser)


def _parse_iteratively(text: str, parser: json.JSONDecoder) -> Any:
    """Parse JSON with an explicit stack to avoid the recursion limit. Keys and scalars are delegated to ``parser``."""
    document: list = []
    stack, pos = [document], 0

    def consume_delimiter(*expected: str) -> str:
        nonlocal pos
        match = _DELIMITER_PATTERN.match(text, pos)
        pos = match.end()
        return match[1] if match[1] in expected else _raise_decode_error("not JSON")

    def parse_scalar() -> Any:
        nonlocal pos
        value, pos = parser.raw_decode(text, pos)
        return value

    def get_closing_bracket() -> str:
        return "}" if type(stack[-1]) is dict else "]"

    while True:
        add_value = getattr(stack[-1], "append", None)
        if add_value is None:
            consume_delimiter("")
            add_value = partial(
                stack[-1].__setitem__,
                (
                    parse_scalar()
                    if text.startswith('"', pos)
                    else _raise_decode_error("not JSON")
                ),
            )
            consume_delimiter(":")
        opening_bracket = consume_delimiter("", "[", "{")
        add_value(
            value := (
                []
                if opening_bracket == "["
                else {} if opening_bracket else parse_scalar()
            )
        )
        if opening_bracket:
            stack.append(value)
            if _DELIMITER_PATTERN.match(text, pos)[1] != get_closing_bracket():
                continue
        while len(stack) > 1 and consume_delimiter(",", get_closing_bracket()) != ",":
            stack.pop()
        if len(stack) == 1:
            consume_delimiter("")
            return document[0] if pos == len(text) else _raise_decode_error("not JSON")


def _raise_decode_error(reason: str) -> NoReturn:
    raise DecodeError(reason)


def _serialize_json(value: Any) -> str:
    """Serialize to compact JSON, using an explicit stack (pushed in reverse order) to support any nesting depth."""
    tokens, stack = [], [value]
    while stack:
        node = stack.pop()
        if type(node) is dict:
            members = [
                part
                for name in node
                for part in (_Delimiter(","), name, _Delimiter(":"), node[name])
            ]
            stack += reversed([_Delimiter("{"), *members[1:], _Delimiter("}")])
        elif type(node) is list:
            items = [part for item in node for part in (_Delimiter(","), item)]
            stack += reversed([_Delimiter("["), *items[1:], _Delimiter("]")])
        else:
            tokens.append(
                node
                if type(node) in (_RawNumber, _Delimiter)
                else json.dumps(node, ensure_ascii=False)
            )
    return "".join(tokens)


def _escape_surrogates(text: str) -> str:
    return text.encode(errors="backslashreplace").decode()


def _to_string(value: Any) -> str | None:
    if type(value) is not str:
        return None if value is None else _raise_decode_error("not a string")
    # Unpaired surrogates cannot be encoded as UTF-8.
    return (
        value
        if value.isascii() or not _SURROGATE_PATTERN.search(value)
        else _raise_decode_error("not UTF-8")
    )


def _to_text(value: Any) -> str | None:
    if type(value) is str or value is None:
        return _to_string(value)
    return (
        _raise_decode_error("not text")
        if isinstance(value, (dict, list))
        else _serialize_json(value)
    )


def _to_double(value: Any) -> float:
    return (
        float(value)
        if type(value) is _RawNumber
        else _raise_decode_error("not a number")
    )


def _truncate_to_int(value: Any, bits: int) -> int | None:
    if value is None:
        return None
    if not (
        type(value) is _RawNumber
        or (type(value) is str and _INTEGER_PATTERN.fullmatch(value))
    ):
        raise DecodeError("not a number")
    if len(value) < 10 and value.isdigit():
        return int(value)
    # Check the magnitude as a float first to avoid expanding extreme exponents into digits.
    magnitude = abs(float(value))
    if magnitude > 2.0**bits:
        raise DecodeError("out of range")
    number = int(Decimal(value)) if magnitude > 0.5 else 0
    return (
        number
        if -(1 << (bits - 1)) <= number < 1 << (bits - 1)
        else _raise_decode_error("out of range")
    )


def _to_exact_long(value: Any) -> int | None:
    is_integer = value is None or (
        type(value) is _RawNumber and _INTEGER_PATTERN.fullmatch(value)
    )
    return (
        _truncate_to_int(value, 64)
        if is_integer
        else _raise_decode_error("not an integer")
    )


def _to_count(value: Any) -> int:
    return _truncate_to_int(value, 32) or 0


#: A nullable string.
STRING = Reader(pa.string(), _to_string)
#: A nullable string; numbers and booleans are converted to their JSON text.
TEXT = Reader(pa.string(), _to_text)
#: A required number.
DOUBLE = Reader(pa.float64(), _to_double)
#: A nullable 64-bit integer, from a number with no fraction or exponent.
EXACT_LONG = Reader(pa.int64(), _to_exact_long)
#: A nullable 64-bit integer, from a number (truncated toward zero) or an integer string.
LONG = Reader(pa.int64(), lambda value: _truncate_to_int(value, 64))
#: A 32-bit integer, from a number (truncated toward zero) or an integer string; null defaults to 0.
COUNT = Reader(pa.int32(), _to_count)
#: Like ``COUNT``, but also converts ``true`` to 1.
COUNT_OR_FLAG = Reader(
    pa.int32(), lambda value: 1 if value is True else _to_count(value)
)
