"""Vectorized Stream VByte codec (Lemire, Kurz and Rupp, 2018) for batches of unsigned 32-bit integer sequences.

Each value takes one to four little-endian *data* bytes. Its length minus one is stored in two bits of a separate
*control* byte, lowest bits first. Each sequence starts on a new control byte, so it can be decoded independently.
"""

import numpy as np
import pyarrow as pa

from ratelake.llm import ragged

# Lookup tables by control byte: the byte lengths of its four values, and which of their 16 bytes are stored.
_LENGTH_TABLE = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_BYTE_MASK_TABLE = (np.arange(4) < _LENGTH_TABLE[:, :, None]).reshape(256, 16)
_DATA_BYTES = _LENGTH_TABLE.sum(axis=1)


def pack(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[pa.BinaryArray, pa.BinaryArray]:
    """The control bytes and the data bytes of each sequence, which is padded with zeros to a multiple of four."""
    lengths = np.diff(offsets)
    quads = np.insert(
        values.astype("<u4", copy=False), np.repeat(offsets[1:], -lengths % 4), 0
    ).reshape(-1, 4)
    length_codes = (
        (quads > 0xFF).astype(np.uint8) + (quads > 0xFFFF) + (quads > 0xFFFFFF)
    )
    control = (
        length_codes[:, 0]
        | length_codes[:, 1] << 2
        | length_codes[:, 2] << 4
        | length_codes[:, 3] << 6
    )
    data = (
        quads.view(np.uint8)
        .ravel()
        .compress(_BYTE_MASK_TABLE.take(control, axis=0).ravel())
    )

    control_offsets = ragged.lengths_to_offsets((lengths + 3) // 4)
    data_offsets = ragged.lengths_to_offsets(
        ragged.segment_sums(_DATA_BYTES[control], control_offsets)
    )
    return ragged.to_binaries(control, control_offsets), ragged.to_binaries(
        data, data_offsets
    )


def unpack(control: pa.Array, data: pa.Array, lengths: np.ndarray) -> np.ndarray:
    """Decode sequences of the given lengths into one flat array."""
    control, control_offsets = ragged.from_strings(control)
    data, data_offsets = ragged.from_strings(data)
    expected_data_lengths = ragged.segment_sums(_DATA_BYTES[control], control_offsets)
    if (np.diff(control_offsets) != (lengths + 3) // 4).any() or (
        np.diff(data_offsets) != expected_data_lengths
    ).any():
        raise ValueError(
            "the control bytes don't match the length or the data bytes of a sequence"
        )

    padded = np.zeros(16 * len(control), np.uint8)
    padded[np.flatnonzero(_BYTE_MASK_TABLE.take(control, axis=0))] = data
    return np.delete(
        padded.view("<u4"),
        ragged.concat_ranges(4 * control_offsets[:-1] + lengths, -lengths % 4),
    )
