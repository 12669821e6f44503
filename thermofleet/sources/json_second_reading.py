"""Fallback parser for the rare, possibly valid JSON strings that Spark's parser rejects.

Spark limits key, number and string lengths and nesting depth, and rejects duplicate object keys.
This parser has no such limits and keeps the last value of a duplicate key.
Results use the variant binary encoding from the Apache Parquet specification.
"""

import json
import re
import struct
from itertools import accumulate

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import VariantType

# No consumer reads past this depth. Deeper objects and arrays are validated but returned empty.
_MAX_NESTING_DEPTH = 16

_STRING_OR_BRACKET_PATTERN = re.compile(r'("(?:[^"\\]++|\\.)*+"?|[][{}])', re.DOTALL)

# Variant header bytes for each value type and for the metadata, all using four-byte sizes.
_NULL = b"\x00"
_TRUE = b"\x04"
_FALSE = b"\x08"
_LONG = b"\x18"
_DOUBLE = b"\x1c"
_STRING = b"\x40"
_OBJECT = b"\x7e"
_ARRAY = b"\x1f"
_NAMES = b"\xc1"


def read_as_variants(texts: pa.Array) -> pa.Array:
    """Parse each UTF-8 string to a variant, or to null if it is not exactly one JSON value."""
    variants = [_json_to_variant(text) if text else None for text in texts.to_pylist()]
    return pa.array(variants, to_arrow_type(VariantType()))


def _json_to_variant(json_bytes: bytes) -> dict[str, bytes] | None:
    try:
        try:
            document = _parse(json_bytes.decode())
        except RecursionError:
            document = _parse(_truncate_deep_nesting(json_bytes.decode()))
    except ValueError:
        return None
    key_to_id: dict[str, int] = {}
    value = _encode(document, key_to_id, _MAX_NESTING_DEPTH)
    encoded_keys = [key.encode(errors="replace") for key in key_to_id]
    return {
        "value": value,
        "metadata": _NAMES
        + _pack_uint32s([len(key_to_id)])
        + _pack_with_offsets(encoded_keys),
    }


def _parse(text: str) -> object:
    def parse_integer(digits: str) -> int | float:
        return int(digits) if len(digits) < 19 else float(digits)

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    return json.loads(text, parse_int=parse_integer, parse_constant=reject_constant)


def _truncate_deep_nesting(text: str) -> str:
    """Validate and empty objects and arrays past the depth limit as they close, without recursion."""
    tokens, open_positions = [], []
    for token in _STRING_OR_BRACKET_PATTERN.split(text):
        tokens.append(token)
        if token in ("[", "{"):
            open_positions.append(len(tokens) - 1)
        elif token in ("]", "}") and open_positions:
            start = open_positions.pop()
            if len(open_positions) >= _MAX_NESTING_DEPTH:
                _parse("".join(tokens[start:]))
                del tokens[start + 1 : -1]
    if open_positions:
        raise ValueError("an object or array is not closed")
    return "".join(tokens)


def _encode(value: object, key_to_id: dict[str, int], remaining_depth: int) -> bytes:
    match value:
        case None:
            return _NULL
        case bool():
            return _TRUE if value else _FALSE
        case int():
            return _LONG + struct.pack("<q", value)
        case float():
            return _DOUBLE + struct.pack("<d", value)
        case str():
            content = value.encode(errors="replace")
            return _STRING + _pack_uint32s([len(content)]) + content
        case list():
            items = [
                _encode(item, key_to_id, remaining_depth - 1)
                for item in value
                if remaining_depth
            ]
            return _ARRAY + _pack_uint32s([len(items)]) + _pack_with_offsets(items)
    keys = sorted(value) if remaining_depth else []
    field_ids = [key_to_id.setdefault(key, len(key_to_id)) for key in keys]
    items = [_encode(value[key], key_to_id, remaining_depth - 1) for key in keys]
    return _OBJECT + _pack_uint32s([len(items), *field_ids]) + _pack_with_offsets(items)


def _pack_uint32s(values: list[int]) -> bytes:
    return struct.pack(f"<{len(values)}I", *values)


def _pack_with_offsets(items: list[bytes]) -> bytes:
    return _pack_uint32s([0, *accumulate(map(len, items))]) + b"".join(items)
