"""Parser for the top-level scalar fields of BSON documents, following the spec at bsonspec.org."""

from collections.abc import Iterator
from datetime import datetime, timedelta
from struct import error as StructError
from struct import unpack_from

LENGTH_BYTES = 4
MIN_DOCUMENT_BYTES = 5

# BSON element type codes.
_DOUBLE, _STRING, _DOCUMENT, _ARRAY, _BINARY, _UNDEFINED, _OBJECT_ID, _BOOLEAN = range(
    1, 9
)
_DATE_TIME, _NULL, _REGEX, _POINTER, _CODE, _SYMBOL, _SCOPED_CODE, _INT32 = range(9, 17)
_TIMESTAMP = 17
_INT64 = 18
_DECIMAL = 19
_MAX_KEY = 127
_MIN_KEY = 255

_NUMERIC_FORMATS = {_DOUBLE: ("<d", 8), _INT32: ("<i", 4), _INT64: ("<q", 8)}
_FIXED_SIZES = {_UNDEFINED: 0, _NULL: 0, _TIMESTAMP: 8, _MAX_KEY: 0, _MIN_KEY: 0}
_EPOCH = datetime(1970, 1, 1)

Scalar = str | int | float | None
Spans = list[tuple[int, int]]


def read_length_prefix(data: bytes, offset: int) -> int:
    """Return the length prefix of the document or value that starts at ``offset``."""
    return unpack_from("<i", data, offset)[0]


def iter_documents(
    data: bytes, offset: int = 0
) -> Iterator[tuple[int, dict[str, Scalar], str | None]]:
    """Yield ``(offset, fields, error)`` for each document, stopping after the first corrupt one."""
    while offset < len(data):
        remaining = len(data) - offset
        if (
            remaining < LENGTH_BYTES
            or (length := read_length_prefix(data, offset)) > remaining
        ):
            yield offset, {}, "cut short"
            return
        try:
            yield offset, read_fields(data, offset, offset + length), None
        except ValueError as error:
            yield offset, {}, f"not valid BSON: {error}"
            return
        offset += length


def read_fields(data: bytes, start: int, end: int) -> dict[str, Scalar]:
    """Parse the fields of the document at ``data[start:end]``, raising ``ValueError`` if invalid.

    ObjectIds and datetimes are returned as strings. Values with no supported column type, such as
    nested documents, are validated and returned as None.
    """
    nested_spans: Spans = []
    try:
        fields = _fields(data, start, end, nested_spans)
        while nested_spans:
            _fields(data, *nested_spans.pop(), nested_spans)
    except (IndexError, StructError) as error:
        raise ValueError("a value runs past the end of the document") from error
    return fields


def _fields(
    data: bytes, start: int, end: int, nested_spans: Spans
) -> dict[str, Scalar]:
    """Parse one document's fields. Nested documents are only recorded in ``nested_spans``."""
    fields = {}
    offset = start + LENGTH_BYTES
    terminator_offset = end - 1
    while offset < terminator_offset:
        bson_type = data[offset]
        name_end = data.index(0, offset + 1, terminator_offset)
        name = data[offset + 1 : name_end].decode()
        if bson_type in _NUMERIC_FORMATS:
            fmt, size = _NUMERIC_FORMATS[bson_type]
            fields[name], offset = (
                unpack_from(fmt, data, name_end + 1)[0],
                name_end + 1 + size,
            )
        else:
            fields[name], offset = _read_value(
                bson_type, data, name_end + 1, nested_spans
            )
    if offset != terminator_offset or data[terminator_offset]:
        raise ValueError("the elements don't end where the document does")
    return fields


def _read_value(
    bson_type: int, data: bytes, offset: int, nested_spans: Spans
) -> tuple[Scalar, int]:
    """Return the value that starts at ``offset`` and its end offset."""
    if bson_type in (_STRING, _SYMBOL):
        return _read_string(data, offset)
    if bson_type == _OBJECT_ID:
        return data[offset : offset + 12].hex(), offset + 12
    if bson_type == _DATE_TIME:
        return _format_datetime(unpack_from("<q", data, offset)[0]), offset + 8
    if bson_type == _DECIMAL:
        return (
            _decode_decimal128(int.from_bytes(data[offset : offset + 16], "little")),
            offset + 16,
        )
    return None, _skip_value(bson_type, data, offset, nested_spans)


def _skip_value(bson_type: int, data: bytes, offset: int, nested_spans: Spans) -> int:
    if bson_type in _FIXED_SIZES:
        return offset + _FIXED_SIZES[bson_type]
    if bson_type == _BOOLEAN and data[offset] <= 1:
        return offset + 1
    if bson_type in (_DOCUMENT, _ARRAY):
        end = offset + _read_checked_length(data, offset, least=MIN_DOCUMENT_BYTES)
        nested_spans.append((offset, end))
        return end
    if bson_type == _BINARY:
        return offset + LENGTH_BYTES + 1 + _read_checked_length(data, offset, least=0)
    if bson_type == _REGEX:
        return data.index(0, data.index(0, offset) + 1) + 1
    if bson_type == _CODE:
        return _read_string(data, offset)[1]
    if bson_type == _POINTER:
        return _read_string(data, offset)[1] + 12
    if bson_type == _SCOPED_CODE:
        return _skip_value(
            _DOCUMENT, data, _read_string(data, offset + LENGTH_BYTES)[1], nested_spans
        )
    raise ValueError(f"no valid value of type {bson_type:#04x}")


def _read_checked_length(data: bytes, offset: int, least: int) -> int:
    length = read_length_prefix(data, offset)
    if length < least:
        raise ValueError(f"impossible length {length}")
    return length


def _read_string(data: bytes, offset: int) -> tuple[str, int]:
    end = offset + LENGTH_BYTES + _read_checked_length(data, offset, least=1)
    if data[end - 1]:
        raise ValueError("a string is not terminated")
    return data[offset + LENGTH_BYTES : end - 1].decode(), end


def _format_datetime(milliseconds: int) -> str | None:
    try:
        timestamp = _EPOCH + timedelta(milliseconds=milliseconds)
    except OverflowError:
        return None
    return timestamp.isoformat(timespec="milliseconds") + "Z"


def _decode_decimal128(bits: int) -> float | None:
    """Decode a finite IEEE 754 decimal128: 1 sign bit, 14 exponent bits, 113 significand bits."""
    if bits >> 125 & 0b11 == 0b11:
        return None
    sign = "-" if bits >> 127 else ""
    return float(f"{sign}{bits % 2**113}e{(bits >> 113) % 2**14 - 6176}")
