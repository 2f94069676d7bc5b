"""Rice coding for compressing unsigned integer arrays to reduce shuffle size.

A Rice code stores each number's low bits (the remainder) as is and the rest (the quotient) in unary.
"""

import struct

import numpy as np

# Header fields: remainder bit width, count of encoded numbers, and the first number (unencoded).
_HEADER_FORMAT = "<BIQ"


def pack(numbers: np.ndarray) -> bytes:
    """Rice-encode an array, returning empty bytes for empty input.

    Each number takes about two bits more than the bit length of the mean.
    """
    if not len(numbers):
        return b""
    values = numbers[1:].astype("<u8")
    bit_width = min(
        max(int(values.mean()) if len(values) else 0, 1).bit_length() - 1, 63
    )
    value_bytes = values.view(np.uint8).reshape(-1, 8)
    low_bits = np.unpackbits(value_bytes, axis=1, count=bit_width, bitorder="little")
    unary_lengths = (values >> np.uint64(bit_width)).astype(np.int64) + 1
    unary_bits = np.zeros(unary_lengths.sum(), np.uint8)
    unary_bits[np.cumsum(unary_lengths) - 1] = 1
    header = struct.pack(_HEADER_FORMAT, bit_width, len(values), int(numbers[0]))
    return header + np.packbits(np.append(low_bits, unary_bits)).tobytes()


def unpack(packed: bytes) -> np.ndarray:
    """Decode an array encoded by ``pack``."""
    if not packed:
        return np.empty(0, np.uint64)
    bit_width, count, first_value = struct.unpack_from(_HEADER_FORMAT, packed)
    bits = np.unpackbits(
        np.frombuffer(packed, np.uint8)[struct.calcsize(_HEADER_FORMAT) :]
    )
    low_bytes = np.packbits(
        bits[: count * bit_width].reshape(count, bit_width), axis=1, bitorder="little"
    )
    remainder_bytes = np.zeros((count, 8), np.uint8)
    remainder_bytes[:, : low_bytes.shape[1]] = low_bytes
    quotients = (
        np.diff(np.flatnonzero(bits[count * bit_width :]), prepend=-1) - 1
    ).astype(np.uint64)
    return np.append(
        np.uint64(first_value),
        quotients << np.uint64(bit_width) | remainder_bytes.view("<u8").ravel(),
    )


def pack_ascending(numbers: np.ndarray) -> bytes:
    """Delta-encode a sorted array, then Rice-encode the deltas."""
    return pack(np.append(numbers[:1], np.diff(numbers)))


def unpack_ascending(packed: bytes) -> np.ndarray:
    """Decode an array encoded by ``pack_ascending``."""
    return np.cumsum(unpack(packed))
