"""Byte-aligned variable-length encoding of 32-bit integers, with lengths stored in a separate control stream.

The layout follows Lemire, Kurz and Rupp, "Stream VByte" (2018). Each value takes one to four little-endian data
bytes. Each control byte stores ``length - 1`` for four values, starting from its lowest two bits. The last
group is zero-padded.
"""

from __future__ import annotations

import numpy as np

# Lookup tables indexed by control byte: each value's length, byte offset within its group, and mask of used bytes.
_LENGTHS = ((np.arange(256)[:, None] >> np.arange(0, 8, 2)) & 3) + 1
_FIRST_BYTES = np.cumsum(_LENGTHS, axis=1) - _LENGTHS
_VALUE_MASKS = ((1 << 8 * _LENGTHS) - 1).astype("<u4")
_BYTE_MASKS = _VALUE_MASKS.view(np.uint8) > 0
_GROUP_LENGTHS = _LENGTHS.sum(axis=1)


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode ``values`` and return the control bytes and data bytes."""
    groups = np.pad(values.astype("<u4", copy=False), (0, -len(values) % 4)).reshape(
        -1, 4
    )
    codes = (groups > 0xFF).astype(np.uint8) + (groups > 0xFFFF) + (groups > 0xFFFFFF)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return (
        control.tobytes(),
        groups.view(np.uint8)
        .compress(_BYTE_MASKS.take(control, axis=0).ravel())
        .tobytes(),
    )


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode ``count`` values by reading four bytes at each value's offset and masking to its length."""
    control_bytes = np.frombuffer(control, np.uint8)
    group_lengths = _GROUP_LENGTHS.take(control_bytes)
    if len(control_bytes) != -(-count // 4) or group_lengths.sum() != len(data):
        raise ValueError(
            f"{len(control)} control and {len(data)} data bytes do not hold {count} values"
        )
    offsets = _FIRST_BYTES.take(control_bytes, axis=0)
    offsets += (np.cumsum(group_lengths) - group_lengths)[:, None]
    strided_view = np.ndarray(len(data), "<u4", data + bytes(3), strides=1)
    return (
        strided_view.take(offsets) & _VALUE_MASKS.take(control_bytes, axis=0)
    ).ravel()[:count]
