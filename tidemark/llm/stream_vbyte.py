"""Byte-aligned variable-length encoding of 32-bit integers, with separate control and data streams.

Each value takes one to four little-endian data bytes. A control byte holds the lengths of four values, two bits each,
starting from the lowest bits. Value boundaries can be found without reading any data bytes, so decoding is a table
lookup, a prefix sum and one gather. See Lemire, Kurz and Rupp, "Stream VByte" (2018).

Values are grouped into rows. Each row starts on a new control byte, so rows can be reordered or read independently
without re-encoding.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tidemark.llm.arrays import to_binary_array, sizes_to_offsets, expand_ranges

# Lookup table from a control byte to the byte lengths of its four values.
_LENGTHS = ((np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1).astype(np.uint8)
_MASKS = ((1 << 8 * _LENGTHS.astype(np.int64)) - 1).astype(np.uint32)


def encode(values: np.ndarray, row_sizes: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode ``values``, split into rows by ``row_sizes``, and return each row's control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    byte_mask = np.ones((len(values), 4), bool)
    extra_bytes = np.zeros(len(values), np.uint8)
    for byte in (1, 2, 3):
        byte_mask[:, byte] = needs_byte = values >= 1 << 8 * byte
        extra_bytes += needs_byte
    slot_mask = _used_slot_mask(row_sizes)
    codes = np.zeros(len(slot_mask), np.uint8)
    codes[slot_mask] = extra_bytes
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    byte_indices = np.flatnonzero(byte_mask)
    data = to_binary_array(
        values.view(np.uint8).take(byte_indices),
        np.searchsorted(byte_indices, 4 * sizes_to_offsets(row_sizes)),
    )
    return to_binary_array(control, sizes_to_offsets((row_sizes + 3) // 4)), data


def decode(control: np.ndarray, data: np.ndarray, row_sizes: np.ndarray) -> np.ndarray:
    """Decode the values of consecutive rows from their concatenated control bytes and concatenated data bytes."""
    slot_mask = _used_slot_mask(row_sizes)
    lengths = _LENGTHS.take(control, axis=0).ravel()[slot_mask]
    starts = np.cumsum(lengths, dtype=np.int64)
    starts -= lengths
    uint32_windows = np.ndarray(
        len(data), "<u4", np.concatenate([data, np.zeros(4, np.uint8)]), strides=(1,)
    )
    return uint32_windows.take(starts) & _MASKS.take(control, axis=0).ravel()[slot_mask]


def _used_slot_mask(row_sizes: np.ndarray) -> np.ndarray:
    """Return a mask of the two-bit control slots that describe a value. The rest pad each row's last control byte."""
    padding = -row_sizes % 4
    offsets = sizes_to_offsets(row_sizes + padding)
    slot_mask = np.ones(offsets[-1], bool)
    slot_mask[expand_ranges(offsets[1:] - padding, padding)] = False
    return slot_mask
