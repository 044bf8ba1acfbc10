"""Stream VByte integer compression (Lemire, Kurz and Rupp, 2018).

Each 32-bit value takes one to four little-endian data bytes. Lengths are stored separately, in
control bytes that describe four values each, least significant bits first.
"""

import numpy as np

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
_EXTRA_BYTES = np.arange(256)[:, None] >> _SHIFTS & 3
# Lookup table mapping each control byte to which of its four values' 16 bytes are stored.
_STORED_BYTE_MASK = (np.arange(4) <= _EXTRA_BYTES[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode values as control bytes and data bytes, zero-padding the last group of four."""
    padded = np.zeros(-(-len(values) // 4) * 4, "<u4")
    padded[: len(values)] = values
    size_codes = (
        (padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    )
    control = (
        size_codes[0::4]
        | size_codes[1::4] << 2
        | size_codes[2::4] << 4
        | size_codes[3::4] << 6
    )
    data = padded.view(np.uint8).compress(
        _STORED_BYTE_MASK.take(control, axis=0).ravel()
    )
    return control.tobytes(), data.tobytes()


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode ``count`` values, raising ``ValueError`` if the stream lengths are inconsistent."""
    byte_indices = np.flatnonzero(
        _STORED_BYTE_MASK.take(np.frombuffer(control, np.uint8), axis=0)
    )
    if len(control) != -(-count // 4) or len(byte_indices) != len(data):
        raise ValueError("the control bytes, the data bytes and the count disagree")
    values = np.zeros(16 * len(control), np.uint8)
    values[byte_indices] = np.frombuffer(data, np.uint8)
    return values.view("<u4")[:count]
