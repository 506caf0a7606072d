"""Raster file readers. They return strips of rows, so the whole raster need not fit in memory."""

import io
import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import BinaryIO, Protocol

import numpy as np
from numpy.lib import format as npy


class Raster(Protocol):
    """An open raster whose ``shape`` is ``(bands, rows, columns)``."""

    shape: tuple[int, ...]

    def rows(self, top: int, bottom: int) -> np.ndarray:
        """Read all bands for the rows from ``top`` (inclusive) to ``bottom`` (exclusive)."""


@dataclass(frozen=True)
class RasterFormat:
    """A raster format's file ``suffix`` and reader. ``open`` should raise on a corrupt file."""

    suffix: str
    open: Callable[[BinaryIO], Raster]


class DecodedRaster:
    """An in-memory ``[band, row, column]`` array, for formats that do not support partial reads."""

    def __init__(self, image: np.ndarray):
        self._image, self.shape = image, image.shape

    def rows(self, top: int, bottom: int) -> np.ndarray:
        return self._image[:, top:bottom]


@dataclass(frozen=True)
class _RowMajorRaster:
    stream: BinaryIO
    data_start: int
    shape: tuple[int, ...]
    dtype: np.dtype

    def rows(self, top: int, bottom: int) -> np.ndarray:
        bands, height, width = self.shape
        row_bytes = width * self.dtype.itemsize
        strip = np.empty((bands, (bottom - top) * width), np.float32)
        for band in range(bands):
            self.stream.seek(self.data_start + (band * height + top) * row_bytes)
            strip[band] = np.frombuffer(
                self.stream.read((bottom - top) * row_bytes), self.dtype
            )
        return strip.reshape(bands, -1, width)


def read_npy_header(stream: BinaryIO) -> tuple[tuple[int, ...], bool, np.dtype]:
    """Return an array's shape, column-major flag and dtype, leaving the stream at the start of the data."""
    read_header = (
        npy.read_array_header_1_0
        if npy.read_magic(stream) == (1, 0)
        else npy.read_array_header_2_0
    )
    shape, is_column_major, dtype = read_header(stream)
    data_start = stream.tell()
    if stream.seek(0, io.SEEK_END) - data_start < math.prod(shape) * dtype.itemsize:
        raise ValueError("the data is cut off")
    stream.seek(data_start)
    return shape, is_column_major, dtype


def _open_npy(stream: BinaryIO) -> Raster:
    shape, is_column_major, dtype = read_npy_header(stream)
    if is_column_major:
        stream.seek(0)
        return DecodedRaster(npy.read_array(stream))
    return _RowMajorRaster(stream, stream.tell(), shape, dtype)


NPY = RasterFormat(".npy", _open_npy)
