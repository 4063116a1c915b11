"""Stream VByte (Lemire, Kurz and Rupp, 2018): encode 32-bit integers in 1-4 bytes, with widths stored separately.

Each control byte holds the widths of four values, two bits each, with the first value in the lowest bits. Data bytes
are little-endian and have no continuation bits, so decoding is branchless and needs only table lookups.
"""

from __future__ import annotations

import numpy as np

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
# Lookup table from control byte to a mask of which of its four values' 16 bytes are stored.
_STORED_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None, None] >> _SHIFTS[:, None] & 3)
).reshape(256, 16)


def control_size(count: int) -> int:
    return (count + 3) // 4


def _stored(control: np.ndarray, count: int) -> np.ndarray:
    return np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0).ravel()[: 4 * count])


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit values and return the control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    widths = np.zeros(4 * control_size(len(values)), np.uint8)
    for bits in (8, 16, 24):
        widths[: len(values)] += values >= 1 << bits
    control = widths[0::4] | widths[1::4] << 2 | widths[2::4] << 4 | widths[3::4] << 6
    return control, values.view(np.uint8).take(_stored(control, len(values)))


def unpack(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first `count` values of a packed stream."""
    values = np.zeros(count, "<u4")
    values.view(np.uint8)[_stored(control, count)] = data
    return values
