"""NumPy and Arrow helpers for vectorized processing of text batches."""

import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import DTypeLike

# LOW_BYTE_MASKS[n] selects the first n bytes of a little-endian uint64.
LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
# 2**64 divided by the golden ratio, the standard constant for multiplicative hashing.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the uint64 starting at each byte offset, except the last seven offsets."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def offsets_from_counts(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(starts[i], starts[i] + counts[i])`` for every ``i``."""
    offsets = offsets_from_counts(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes and their offsets. Texts must be non-null."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def text_slices(
    texts: pa.Array, max_bytes: int = 1 << 20, max_rows: int = 8192
) -> Iterator[slice]:
    """Split a batch into slices to bound memory usage. An oversized text gets its own slice."""
    _, offsets = text_bytes(texts)
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flat(column: pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return column.combine_chunks().flatten().to_numpy()


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays into one zstd-compressed blob, grouping their bytes by significance."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    parts = [struct.pack(f"<{len(arrays)}q", *map(len, arrays))]
    for array in arrays:
        for plane in (
            np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T
        ):
            parts.append(compressor.compress(plane.tobytes()))
            parts.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, compressor.flush()])


def unpack_arrays(packed: bytes, dtypes: Sequence[DTypeLike]) -> list[np.ndarray]:
    """Deserialize the output of ``pack_arrays``, given the original dtypes."""
    header = struct.Struct(f"<{len(dtypes)}q")
    data = (
        zstandard.ZstdDecompressor().decompressobj().decompress(packed[header.size :])
    )
    arrays, offset = [], 0
    for length, dtype in zip(header.unpack_from(packed), map(np.dtype, dtypes)):
        planes = np.frombuffer(data, np.uint8, length * dtype.itemsize, offset)
        arrays.append(planes.reshape(dtype.itemsize, length).T.ravel().view(dtype))
        offset += len(planes)
    return arrays
