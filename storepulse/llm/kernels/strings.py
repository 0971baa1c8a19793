"""Byte- and word-level operations on Arrow strings that avoid per-string Python objects."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from xxhash import xxh64_intdigest

from storepulse.llm.kernels.arrays import lengths_to_offsets, mix, runs

# Kernels use tens of bytes of memory per byte of text, so they process batches in chunks this size.
CHUNK_BYTES = 1 << 20

_POSITION_MULTIPLIERS = mix(np.arange(256), 0) | np.uint64(1)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_SPAN_BYTES = 40
_PUNCTUATION_AS_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)


def strings_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of an array of non-null strings."""
    is_large = strings.type in (pa.large_string(), pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets_buffer, np.int64 if is_large else np.int32)
    offsets = offsets[strings.offset : strings.offset + len(strings) + 1].astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_strings(
    data: np.ndarray | bytes, offsets: np.ndarray, arrow_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from a byte buffer and offsets. Inverse of `strings_to_bytes`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


def pack_values(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Pack each group (by default, all values) into a binary blob, which Spark transfers cheaply."""
    offsets = np.array([0, len(values)]) if offsets is None else offsets
    row_bytes = values.itemsize * math.prod(values.shape[1:])
    return bytes_to_strings(values.tobytes(), offsets * row_bytes, pa.binary())


def unpack_values(
    blobs: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets serialized by `pack_values`."""
    data, offsets = strings_to_bytes(
        blobs.combine_chunks() if isinstance(blobs, pa.ChunkedArray) else blobs
    )
    return np.frombuffer(data, dtype), offsets // np.dtype(dtype).itemsize


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Group whole texts into chunks of at most `chunk_bytes`. A longer text gets its own chunk."""
    # Add 256 bytes per text to account for the kernels' fixed per-text overhead.
    sizes = np.diff(strings_to_bytes(texts)[1]) + 256
    return (texts[chunk] for chunk in runs(lengths_to_offsets(sizes), chunk_bytes))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words with per-text offsets."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), lengths_to_offsets(
        pc.list_value_length(word_lists).fill_null(0).to_numpy()
    )


def split_normalized_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Like `split_words`, but return case-folded alphanumeric tokens."""
    casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    data, offsets = strings_to_bytes(
        pc.replace_substring_regex(casefolded, r"[^\x00-\x7F\pL\pM\pN]+", " ")
    )
    return split_words(
        bytes_to_strings(data.tobytes().translate(_PUNCTUATION_AS_SPACE), offsets)
    )


def lookup_word_ids(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's 1-based index in `vocabulary`, or 0 for out-of-vocabulary words."""
    return pc.index_in(words, vocabulary.cast(words.type)).fill_null(-1).to_numpy() + 1


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute fast 64-bit hashes of non-empty words, suitable for bucketing but not equality."""
    data, offsets = strings_to_bytes(words)
    starts, lengths = offsets[:-1], np.diff(offsets)
    positions = np.arange(len(data), dtype=np.uint32).astype(np.uint8)
    positions -= np.repeat(starts.astype(np.uint8), lengths)
    return mix(
        np.add.reduceat(_POSITION_MULTIPLIERS[positions] * data, starts), lengths
    )


def word_digests(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word that is strong enough to use as its identifier."""
    data, offsets = strings_to_bytes(words)
    return span_digests(data, offsets[:-1], np.diff(offsets))


def span_digests(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute `word_digests` for byte spans. Short spans are vectorized in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def update_hash(
        state: np.ndarray, spans: np.ndarray | slice, offset: int
    ) -> np.ndarray:
        chunk = uint64_view[starts[spans] + offset] & _LOW_BYTE_MASKS.take(
            lengths[spans] - offset, mode="clip"
        )
        return mix(state ^ chunk, 0)

    digests = update_hash(mix(lengths), slice(None), 0)
    remaining = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_SPAN_BYTES, 8):
        digests[remaining] = update_hash(digests[remaining], remaining, offset)
        remaining = remaining[lengths[remaining] > offset + 8]
    long_spans = zip(starts[remaining].tolist(), lengths[remaining].tolist())
    digests[remaining] = np.fromiter(
        (xxh64_intdigest(padded[s : s + n]) for s, n in long_spans), np.uint64
    )
    return digests


def byte_to_char_offsets(data: np.ndarray) -> np.ndarray:
    """Count the characters that start before each UTF-8 byte offset, including the end offset."""
    char_offsets = np.zeros(len(data) + 1, np.int32)
    np.cumsum((data & 0xC0) != 0x80, dtype=np.int32, out=char_offsets[1:])
    return char_offsets
