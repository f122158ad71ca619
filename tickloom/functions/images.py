"""Black-and-white images stored in binary columns in row-major order, top row first.

An image uses either one byte per pixel (0 or 255) or one bit per pixel; the bit depth is inferred from its length.
Rendered charts are bit-packed, which makes them eight times cheaper to store and shuffle. ``image_md5``
is always computed on the 8-bit form, so identical images have the same digest.
"""

from __future__ import annotations

import hashlib
import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tickloom.functions.arrays import binary_column_to_matrix

IMAGE_RECORD = "image binary, lit_count int, image_md5 string"

_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"


def count_lit_bytes(image_col: str) -> str:
    """Build SQL that counts the non-zero pixels in an 8-bit image."""
    return f"length(replace(decode({image_col}, 'ISO-8859-1'), chr(0), ''))"


def decode_greyscale(images: pa.Array, height: int, width: int) -> np.ndarray:
    """Decode a batch of 1-bit or 8-bit images to a uint8 array of shape (images, height, width)."""
    data = binary_column_to_matrix(images)
    if _is_packed(data, height, width):
        data = np.unpackbits(data, axis=1) * np.uint8(255)
    return data.reshape(-1, height, width)


def decode_lit_mask(data: np.ndarray, height: int, width: int) -> np.ndarray:
    """Decode each row of 1-bit or 8-bit image data to a uint8 mask: 1 for non-zero pixels, otherwise 0."""
    return (
        np.unpackbits(data, axis=1)
        if _is_packed(data, height, width)
        else (data != 0).view(np.uint8)
    )


def _is_packed(data: np.ndarray, height: int, width: int) -> bool:
    if height * width not in (data.shape[1], data.shape[1] * 8):
        raise ValueError(
            f"images of {data.shape[1]} bytes are not {height} by {width} pixels"
        )
    return data.shape[1] < height * width


def pack_image_records(masks: np.ndarray) -> pa.StructArray:
    """Pack boolean masks of shape (images, height, width) into ``IMAGE_RECORD`` structs."""
    num_images, height, width = masks.shape
    pixels = masks.reshape(num_images, height * width).view(np.uint8)
    packed = np.packbits(pixels, axis=1)
    columns = [
        pa.array([row.tobytes() for row in packed], pa.binary()),
        pa.array(np.bitwise_count(packed).sum(axis=1, dtype=np.int32)),
        pa.array(
            [
                hashlib.md5(row, usedforsecurity=False).hexdigest()
                for row in pixels * np.uint8(255)
            ],
            pa.string(),
        ),
    ]
    return pa.StructArray.from_arrays(columns, ["image", "lit_count", "image_md5"])


def to_grey_bytes(image_col: str, height: int, width: int) -> Column:
    """Convert each image to one byte per pixel."""

    @arrow_udf("binary")
    def unpack_images(images: pa.Array) -> pa.Array:
        return pa.array(
            [image.tobytes() for image in decode_greyscale(images, height, width)],
            pa.binary(),
        )

    return unpack_images(image_col)


def to_png(image_col: str, height: int, width: int) -> Column:
    """Encode each image as a complete 8-bit greyscale PNG file."""
    header = _PNG_SIGNATURE + _png_chunk(
        b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 0, 0, 0, 0)
    )
    trailer = _png_chunk(b"IEND", b"")

    @arrow_udf("binary")
    def encode(images: pa.Array) -> pa.Array:
        # Every scanline starts with its filter type; 0 means unfiltered.
        scanlines = np.pad(
            decode_greyscale(images, height, width), ((0, 0), (0, 0), (1, 0))
        )
        return pa.array(
            [
                header + _png_chunk(b"IDAT", zlib.compress(image)) + trailer
                for image in scanlines
            ],
            pa.binary(),
        )

    return encode(image_col)


def _png_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )
