"""Encode clipped line features as vector tiles (MVT 2.1), a protocol buffer format."""

import gzip
import json
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from trailweave.kernels.arrays import counts_to_offsets

EXTENT = 4096

# Field numbers and codes from the MVT specification.
_TILE_LAYER = 3
_LAYER_NAME = 1
_LAYER_FEATURE = 2
_LAYER_KEY = 3
_LAYER_VALUE = 4
_LAYER_EXTENT = 5
_LAYER_VERSION = 15
_FEATURE_TAGS = 2
_FEATURE_TYPE = 3
_FEATURE_GEOMETRY = 4
_VALUE_STRING, _VALUE_SIGNED = 1, 6
_VERSION = 2
_LINESTRING = 2
_MOVE_TO = 1
_LINE_TO = 2

_TILES_PER_BATCH = 256
_BYTES = [bytes([value]) for value in range(256)]


def encode_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream features into gzipped tiles, one row per tile. Input must be sorted by tile and layer."""
    types = [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]
    names = ["zoom", "tile_x", "tile_y", "feature_count", "tile_data"]
    tiles = (
        (*tile_key, *_encode_tile(rows))
        for tile_key, rows in groupby(_features(batches), itemgetter(0))
    )
    for chunk in batched(tiles, _TILES_PER_BATCH):
        yield pa.record_batch(list(map(pa.array, zip(*chunk), types)), names)


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        *key_columns, layer, fields, commands = (
            batch[name].to_numpy(zero_copy_only=False).tolist()
            for name in ("zoom", "tile_x", "tile_y", "layer", "fields", "commands")
        )
        yield from zip(zip(*key_columns), layer, fields, commands)


def _encode_tile(features: Iterable[tuple]) -> tuple[int, bytes]:
    features = list(features)
    layers = (
        _encode_layer(name, rows) for name, rows in groupby(features, itemgetter(1))
    )
    tile = b"".join(_encode_field(_TILE_LAYER, layer) for layer in layers)
    return len(features), gzip.compress(tile, compresslevel=6, mtime=0)


def _encode_layer(name: str, features: Iterable[tuple]) -> bytes:
    keys, values = {}, {}

    @cache
    def encode_header(fields: str) -> bytes:
        tags = b"".join(
            _encode_varint(keys.setdefault(key, len(keys)))
            + _encode_varint(values.setdefault(value, len(values)))
            for key, value in json.loads(fields).items()
        )
        return _encode_field(_FEATURE_TAGS, tags) + _encode_field(
            _FEATURE_TYPE, _LINESTRING
        )

    parts = [
        _encode_field(_LAYER_VERSION, _VERSION),
        _encode_field(_LAYER_NAME, name.encode()),
    ]
    for _, _, fields, geometry in features:
        parts.append(
            _encode_field(
                _LAYER_FEATURE,
                encode_header(fields) + _encode_field(_FEATURE_GEOMETRY, geometry),
            )
        )
    parts += [_encode_field(_LAYER_KEY, key.encode()) for key in keys]
    parts += [_encode_field(_LAYER_VALUE, _encode_value(value)) for value in values]
    return b"".join([*parts, _encode_field(_LAYER_EXTENT, EXTENT)])


def encode_geometry_commands(
    x0: np.ndarray, y0: np.ndarray, x1: np.ndarray, y1: np.ndarray, offsets: np.ndarray
) -> list[bytes]:
    """Encode the segments between each pair of consecutive offsets as one MVT geometry.

    A MoveTo command is emitted wherever a segment does not continue from the previous one.
    """
    cursor_x = np.roll(x1, 1)
    cursor_y = np.roll(y1, 1)
    cursor_x[offsets[:-1]] = cursor_y[offsets[:-1]] = 0
    needs_move = (x0 != cursor_x) | (y0 != cursor_y)
    needs_move[offsets[:-1]] = True
    part_ids = np.cumsum(needs_move) - 1
    move_to = np.full(len(x0), 1 << 3 | _MOVE_TO)
    line_to = np.bincount(part_ids)[part_ids] << 3 | _LINE_TO
    commands = np.column_stack(
        [move_to, _encode_zigzag(x0 - cursor_x), _encode_zigzag(y0 - cursor_y)]
        + [line_to, _encode_zigzag(x1 - x0), _encode_zigzag(y1 - y0)]
    )

    command_mask = needs_move[:, None] | (np.arange(6) >= 4)
    shifted = commands[command_mask].astype(np.uint32)[:, None] >> np.arange(
        0, 35, 7, dtype=np.uint32
    )
    byte_mask = (shifted > 0) | (np.arange(5) == 0)
    varint_groups = shifted[byte_mask]
    data = (
        ((varint_groups & 0x7F) | (varint_groups > 0x7F) << 7)
        .astype(np.uint8)
        .tobytes()
    )
    byte_offsets = counts_to_offsets(byte_mask.sum(axis=1))[
        counts_to_offsets(command_mask.sum(axis=1))[offsets]
    ].tolist()
    return [data[start:end] for start, end in zip(byte_offsets, byte_offsets[1:])]


def _encode_value(value: str | int) -> bytes:
    if isinstance(value, str):
        return _encode_field(_VALUE_STRING, value.encode())
    return _encode_field(_VALUE_SIGNED, _encode_zigzag(value))


def _encode_field(field_number: int, value: int | bytes) -> bytes:
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value


def _encode_varint(value: int) -> bytes:
    if value <= 0x7F:
        return _BYTES[value]
    return _BYTES[value & 0x7F | 0x80] + _encode_varint(value >> 7)


def _encode_zigzag(value: int | np.ndarray) -> int | np.ndarray:
    return (value << 1) ^ (value >> 63)
