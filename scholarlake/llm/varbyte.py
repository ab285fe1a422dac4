"""Stream VByte codec (Lemire, Kurz and Rupp, 2018) for unsigned 32-bit integers.

Each value takes one to four little-endian data bytes. Lengths are stored separately as 2-bit codes,
four per control byte, with the first value in the lowest bits. The decoder can therefore locate
values with a table lookup per control byte, without inspecting the data bytes.
"""

from __future__ import annotations

import numpy as np

_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
# Lookup tables by control byte: total size of its four values, and each value's offset and bitmask.
_GROUP_BYTES = _LENGTHS.sum(axis=1)
_STARTS = _LENGTHS.cumsum(axis=1) - _LENGTHS
_MASKS = ((1 << 8 * _LENGTHS) - 1).astype("<u4")
_IS_STORED = _MASKS.view(np.uint8) != 0


def control_size(count: int) -> int:
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the control bytes and data bytes."""
    groups = np.zeros((control_size(len(values)), 4), "<u4")
    groups.reshape(-1)[: len(values)] = values
    length_codes = (
        (groups > 0xFF).view(np.uint8) + (groups > 0xFFFF) + (groups > 0xFFFFFF)
    )
    control = (
        length_codes[:, 0]
        | length_codes[:, 1] << 2
        | length_codes[:, 2] << 4
        | length_codes[:, 3] << 6
    )
    data = (
        groups.view(np.uint8)
        .reshape(-1)
        .compress(_IS_STORED.take(control, axis=0).reshape(-1))
    )
    return control, data[: len(data) - (groups.size - len(values))]


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode ``count`` values from the output of `encode`."""
    group_bytes = _GROUP_BYTES.take(control)
    n_padding = 4 * len(control) - count
    if len(control) != control_size(count) or group_bytes.sum() - n_padding != len(
        data
    ):
        raise ValueError("the control bytes do not describe the data bytes")
    offsets = _STARTS.take(control, axis=0)
    offsets += (np.cumsum(group_bytes) - group_bytes)[:, None]
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint32_windows = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,))
    return (uint32_windows.take(offsets) & _MASKS.take(control, axis=0)).reshape(-1)[
        :count
    ]
