"""NumPy views of Arrow arrays, and batching helpers that bound per-task memory usage."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def iter_text_batches(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive batches of at most ``max_bytes``; an oversized text gets its own batch."""
    for start, end in iter_batch_bounds(
        pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes
    ):
        yield texts[start:end]


def iter_batch_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield bounds of batches totalling at most ``limit``; an oversized item gets its own batch."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, end
        start = end


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of ``texts``, treating nulls as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(
    texts: pa.Array, boundary_table: np.ndarray, max_bytes: int | None = None
) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly into words, returning the words and each text's offset into them.

    Splits between bytes ``a`` and ``b`` where ``boundary_table[a, b]`` is true. Longer words are
    also split every ``max_bytes`` bytes, rounded down to a UTF-8 character boundary.
    """
    data, offsets = get_utf8_buffers(texts)
    is_word_start = np.ones(len(data) + 1, bool)
    is_word_start[1:-1] = boundary_table.ravel().take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    is_word_start[offsets] = True
    boundaries = np.flatnonzero(is_word_start)
    if max_bytes and len(
        oversized_indices := np.flatnonzero(np.diff(boundaries) > max_bytes)
    ):
        extra_boundaries = np.concatenate(
            [
                np.arange(boundaries[i], boundaries[i + 1], max_bytes)
                for i in oversized_indices
            ]
        )
        while (is_continuation_byte := data[extra_boundaries] & 0xC0 == 0x80).any():
            extra_boundaries -= is_continuation_byte
        is_word_start[extra_boundaries] = True
        boundaries = np.flatnonzero(is_word_start)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, offsets)


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets into a single list."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
