"""Patched frame-of-reference blocks of token ids.

A block stores its minimum, the offsets from it packed at a width that fits
``FIT`` of them, and the wider offsets in an exception list.
"""

from __future__ import annotations

import struct

import numpy as np

FIT = 0.95
HEADER = "<IIBI"


def pack_block(ids: np.ndarray) -> bytes:
    """One block: count, minimum, width and number of exceptions, then packed offsets and the exceptions."""
    low = int(ids.min())
    offsets = (ids - low).astype(np.uint32)
    at = min(len(ids) - 1, int(FIT * len(ids)))
    width = int(np.partition(offsets, at)[at]).bit_length()
    wide = np.flatnonzero(offsets >> np.uint32(width)) if width < 32 else np.zeros(0, np.int64)
    bits = np.unpackbits(offsets.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)[:, 32 - width:]
    return (struct.pack(HEADER, len(ids), low, width, len(wide)) + np.packbits(bits).tobytes()
            + wide.astype("<u4").tobytes() + offsets[wide].astype("<u4").tobytes())


def unpack_block(data: bytes, start: int = 0) -> np.ndarray:
    """The ids of the block that begins at byte ``start``."""
    n, low, width, wide = struct.unpack_from(HEADER, data, start)
    start += struct.calcsize(HEADER)
    packed = np.frombuffer(data, np.uint8, -(-n * width // 8), start)
    bits = np.zeros((n, 32), np.uint8)
    bits[:, 32 - width:] = np.unpackbits(packed, count=n * width).reshape(n, width)
    offsets = np.packbits(bits, axis=1).view(">u4").ravel().astype(np.uint32)
    start += len(packed)
    places = np.frombuffer(data, "<u4", wide, start)
    offsets[places] = np.frombuffer(data, "<u4", wide, start + 4 * wide)
    return offsets + np.uint32(low)
