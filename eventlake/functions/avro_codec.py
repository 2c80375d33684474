"""Decoding of schema-framed Avro event payloads.

A framed payload is one zero byte, a 4-byte big-endian schema id, then the
event record in Avro binary encoding (fields in contract order).  Spark's own
``from_avro`` needs the external Avro module, so the record body is decoded
here by a small vectorised helper running inside Spark tasks over Arrow
batches; everything around it stays in Spark expressions.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.contract import ACCEPTED_EVENT_TYPES

FRAME_MAGIC = 0
FRAME_HEADER_BYTES = 5

AVRO_DECODED_TYPE = T.StructType(
    [
        T.StructField("ok", T.BooleanType()),
        T.StructField("schema_id", T.IntegerType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("meta_keys", T.ArrayType(T.StringType())),
        T.StructField("meta_values", T.ArrayType(T.StringType())),
    ]
)


class _Truncated(ValueError):
    pass


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    """One zig-zag varint long."""
    shift = 0
    acc = 0
    while True:
        if pos >= len(buf):
            raise _Truncated("varint runs past the end")
        byte = buf[pos]
        pos += 1
        acc |= (byte & 0x7F) << shift
        if not byte & 0x80:
            break
        shift += 7
        if shift > 63:
            raise ValueError("varint longer than 10 bytes")
    value = (acc >> 1) ^ -(acc & 1)
    if not -(1 << 63) <= value < (1 << 63):
        raise ValueError("long out of range")
    return value, pos


def _read_string(buf: bytes, pos: int) -> tuple[str, int]:
    size, pos = _read_long(buf, pos)
    if size < 0 or pos + size > len(buf):
        raise _Truncated("string runs past the end")
    return buf[pos:pos + size].decode("utf-8"), pos + size


def _read_map(buf: bytes, pos: int) -> tuple[dict[str, str], int]:
    out: dict[str, str] = {}
    while True:
        count, pos = _read_long(buf, pos)
        if count == 0:
            return out, pos
        if count < 0:
            count = -count
            _, pos = _read_long(buf, pos)  # block size in bytes, not needed to decode
        for _ in range(count):
            key, pos = _read_string(buf, pos)
            val, pos = _read_string(buf, pos)
            out[key] = val


def decode_framed_event(payload: bytes | None) -> tuple:
    """Decode one framed event; ``ok`` is False unless every byte is consumed."""
    failed = (False, None, None, None, None, None, None, None)
    if payload is None or len(payload) < FRAME_HEADER_BYTES or payload[0] != FRAME_MAGIC:
        return failed
    try:
        schema_id = int.from_bytes(payload[1:FRAME_HEADER_BYTES], "big", signed=True)
        pos = FRAME_HEADER_BYTES
        event_id, pos = _read_string(payload, pos)
        user_id, pos = _read_string(payload, pos)
        symbol, pos = _read_long(payload, pos)
        if not 0 <= symbol < len(ACCEPTED_EVENT_TYPES):
            return failed
        timestamp, pos = _read_long(payload, pos)
        metadata, pos = _read_map(payload, pos)
    except (ValueError, UnicodeDecodeError):
        return failed
    if pos != len(payload):
        return failed
    return (True, schema_id, event_id, user_id, ACCEPTED_EVENT_TYPES[symbol], timestamp,
            list(metadata.keys()), list(metadata.values()))


def _encode_long(value: int) -> bytes:
    acc = (value << 1) ^ (value >> 63)
    acc &= (1 << 64) - 1
    out = bytearray()
    while True:
        byte = acc & 0x7F
        acc >>= 7
        if acc:
            out.append(byte | 0x80)
        else:
            out.append(byte)
            return bytes(out)


def _encode_string(value: str) -> bytes:
    data = value.encode("utf-8")
    return _encode_long(len(data)) + data


def encode_framed_event(event_id: str, user_id: str, event_type: str, timestamp: int,
                        metadata: dict[str, str] | None, schema_id: int = 1) -> bytes:
    """Frame and encode one contract-valid event (the producer side of the codec)."""
    body = bytearray()
    body += _encode_string(event_id)
    body += _encode_string(user_id)
    body += _encode_long(ACCEPTED_EVENT_TYPES.index(event_type))
    body += _encode_long(timestamp)
    items = list((metadata or {}).items())
    if items:
        body += _encode_long(len(items))
        for key, val in items:
            body += _encode_string(key) + _encode_string(val)
    body += _encode_long(0)
    return bytes([FRAME_MAGIC]) + schema_id.to_bytes(4, "big", signed=True) + bytes(body)


@F.pandas_udf(AVRO_DECODED_TYPE)
def _decode_framed_batch(values: pd.Series) -> pd.DataFrame:
    rows = [decode_framed_event(v) for v in values]
    return pd.DataFrame(rows, columns=AVRO_DECODED_TYPE.fieldNames())


def starts_with_frame(value: Column) -> Column:
    return value.isNotNull() & (F.length(value) >= FRAME_HEADER_BYTES) & (
        F.substring(value, 1, 1) == F.unhex(F.lit("00"))
    )


def decode_framed(value: Column) -> Column:
    """Struct of decoded fields for framed payloads; other rows pass NULL to the decoder."""
    return _decode_framed_batch(F.when(starts_with_frame(value), value))
