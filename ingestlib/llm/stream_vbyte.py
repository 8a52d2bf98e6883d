"""Byte-aligned encoding of unsigned 32-bit integers (Stream VByte: Lemire, Kurz and Rupp, 2018).

Each value takes one to four little-endian data bytes. Its length is stored separately, in two bits of a
control byte shared by four values. A lookup table maps each control byte to a mask of which of the group's
sixteen bytes are stored, so neither encoding nor decoding needs a per-value loop or branch.
"""

from __future__ import annotations

import numpy as np

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
_EXTRA_BYTES = (np.arange(256)[:, None] >> _SHIFTS) & 3
_STORED = (np.arange(4) <= _EXTRA_BYTES[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray) -> bytes:
    """Encode ``values`` as control bytes followed by data bytes. The last group of four is zero-padded."""
    groups = np.zeros((_group_count(len(values)), 4), "<u4")
    groups.reshape(-1)[: len(values)] = values
    extra_bytes = (
        (groups > 0xFF).view(np.uint8) + (groups > 0xFFFF) + (groups > 0xFFFFFF)
    )
    control = (
        extra_bytes[:, 0]
        | extra_bytes[:, 1] << 2
        | extra_bytes[:, 2] << 4
        | extra_bytes[:, 3] << 6
    )
    data = np.compress(_STORED.take(control, axis=0).reshape(-1), groups.view(np.uint8))
    return control.tobytes() + data.tobytes()


def decode(encoded: bytes, count: int) -> np.ndarray:
    """Decode ``count`` values from the output of ``encode``. Raises ``ValueError`` on missing or trailing bytes."""
    group_count = _group_count(count)
    control = np.frombuffer(encoded, np.uint8, group_count)
    data = np.frombuffer(encoded, np.uint8)[group_count:]
    byte_offsets = np.flatnonzero(_STORED.take(control, axis=0))
    if len(byte_offsets) != len(data):
        raise ValueError(
            f"The control bytes announce {len(byte_offsets)} data bytes, but there are {len(data)}."
        )
    values = np.zeros(16 * group_count, np.uint8)
    values[byte_offsets] = data
    return values.view("<u4")[:count]


def _group_count(count: int) -> int:
    return (count + 3) // 4
