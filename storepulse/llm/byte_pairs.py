"""Byte-level BPE: encode with the `tokenizers` library and decode with its byte mapping.

The library operates on characters, so each of the 256 bytes maps to one printable character. A
ranks file is converted to a vocabulary and merges in that alphabet. Decoding inverts the mapping
and concatenates all of a text's bytes before decoding them as UTF-8, since a token may end in the
middle of a character.

Most words in a batch are duplicates, so texts are split at boundaries the split pattern can't match
across, and each distinct split is encoded once. This produces the same IDs as encoding whole texts
and is several times faster. No shuffle is required.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Mapping
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from storepulse.llm.kernels.arrays import (
    lengths_to_offsets,
    list_array,
    runs,
    struct_array,
)
from storepulse.llm.kernels.strings import (
    strings_to_bytes,
    byte_to_char_offsets,
    bytes_to_strings,
)
from storepulse.llm.tasks import map_texts, share

DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Printable Latin-1 bytes map to themselves; the rest map to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_BYTE_TO_CHAR = {byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE)}
_CHAR_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHAR.items()}

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = sorted(
    {chr(c).encode()[-2] for c in range(0x80, 0x3001) if chr(c).isspace()}
)

_ENCODE_BATCH_BYTES = 4 << 20
_DECODE_BATCH_IDS = 1 << 20
_SPLITS_PER_CALL = 2_000
_CACHE_BYTES = 12 << 20


class BytePairCodec:
    """A byte-level BPE vocabulary with the GPT-2 split pattern and no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("ranks must run from 0 without gaps")
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("every single byte needs a rank")
        sorted_tokens = sorted(ranks, key=ranks.get)
        self.tokens = [
            token.decode("latin-1").translate(_BYTE_TO_CHAR) for token in sorted_tokens
        ]
        self._known_cuts = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    @classmethod
    def from_file(cls, path: str | None = None) -> BytePairCodec:
        """Load one base64 token and rank per line, by default from the file in `$TOKENIZER_DIR`."""
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
        lines = (line.split() for line in file.read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, docs: DataFrame, offsets: bool = True) -> DataFrame:
        """Tokenize documents into `doc_id` and `ids`, plus `starts` and `ends` if `offsets` is set.

        Offsets are in code points, and ends are exclusive. If a character is split across tokens,
        each of them spans the whole character. Null and empty texts have no tokens, and long texts
        are not truncated. Ties between merges go to the leftmost. Each input row produces one
        output row regardless of its ID. Other columns are ignored, and empty input returns no rows.
        """
        fields = ("ids", "starts", "ends") if offsets else ("ids",)
        schema = ", ".join(f"{field} array<int>" for field in fields)
        kernel = partial(self.encode_texts, offsets=offsets)
        tokens = map_texts(docs.sparkSession, kernel, schema, _ENCODE_BATCH_BYTES)
        return docs.select("doc_id", tokens.alias("tokens")).select(
            "doc_id", "tokens.*"
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `ids` as in `encode`, plus the `packed` IDs and `decoded` bytes.

        Packed IDs are little-endian unsigned 32-bit integers, as in a training token file. One
        Python worker both encodes and decodes; `encode` and `decoded_bytes` would need one each.
        """
        schema = "ids array<int>, packed binary, decoded binary"
        tokens = map_texts(
            docs.sparkSession, self._round_trip_texts, schema, _ENCODE_BATCH_BYTES
        )
        return docs.select("doc_id", tokens.alias("tokens")).select(
            "doc_id", "tokens.*"
        )

    def decoded_bytes(self, spark: SparkSession, ids: Column | str) -> Column:
        """Decode a column of ID lists to exact bytes. Null lists are empty; unknown IDs raise."""
        broadcast_codec = share(spark, self)

        @F.arrow_udf("binary")
        def decode(id_lists: pa.Array) -> pa.Array:
            batch_slices = runs(_list_offsets(id_lists), _DECODE_BATCH_IDS)
            return pa.concat_arrays(
                [
                    broadcast_codec.value._decode_lists(id_lists[batch_slice])
                    for batch_slice in batch_slices
                ]
            )

        return decode(ids)

    def decoded_text(self, spark: SparkSession, ids: Column | str) -> Column:
        """Return `decoded_bytes` as text, replacing incomplete characters with U+FFFD."""
        return F.make_valid_utf8(self.decoded_bytes(spark, ids).cast("string"))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying `Tokenizer`. Each merge has the rank of the token it produces."""
        vocabulary = {token: rank for rank, token in enumerate(self.tokens)}
        merges = [
            (token[:pos], token[pos:])
            for token in self.tokens
            for pos in range(1, len(token))
            if token[:pos] in vocabulary and token[pos:] in vocabulary
        ]
        tokenizer = Tokenizer(
            models.BPE(vocabulary, merges, ignore_merges=True, cache_capacity=0)
        )
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return tokenizer

    @cached_property
    def _token_bytes(self) -> pa.Array:
        return pa.array(
            [t.translate(_CHAR_TO_BYTE).encode("latin-1") for t in self.tokens]
        )

    @cached_property
    def _token_lengths(self) -> np.ndarray:
        return pc.binary_length(self._token_bytes).to_numpy()

    def encode_texts(self, texts: pa.Array, offsets: bool) -> pa.Array:
        """Encode an array of non-null texts as in `encode`, returning one struct per text."""
        data, text_offsets = strings_to_bytes(texts)
        split_offsets = _find_safe_split_points(data, text_offsets)
        splits = bytes_to_strings(data, split_offsets).dictionary_encode()
        ids_by_split = self._ids_of(splits.dictionary).take(splits.indices)
        ids = ids_by_split.flatten()
        id_offsets = _list_offsets(ids_by_split)[
            np.searchsorted(split_offsets, text_offsets)
        ]
        fields = {"ids": ids}
        if offsets:
            byte_offsets = lengths_to_offsets(self._token_lengths[ids.to_numpy()])
            char_offsets = byte_to_char_offsets(data)
            text_starts = np.repeat(
                char_offsets[text_offsets[:-1]], np.diff(id_offsets)
            )
            fields["starts"] = char_offsets[byte_offsets[:-1] + 1] - 1 - text_starts
            fields["ends"] = char_offsets[byte_offsets[1:]] - text_starts
        return struct_array(
            {name: list_array(id_offsets, values) for name, values in fields.items()}
        )

    def _round_trip_texts(self, texts: pa.Array) -> pa.Array:
        ids = self.encode_texts(texts, offsets=False).field("ids")
        flat_ids = ids.flatten().to_numpy().astype("<u4")
        packed = bytes_to_strings(
            flat_ids, _list_offsets(ids) * flat_ids.itemsize, pa.binary()
        )
        return struct_array(
            {"ids": ids, "packed": packed, "decoded": self._decode_lists(ids)}
        )

    def _ids_of(self, splits: pa.Array) -> pa.ListArray:
        """Encode distinct splits, caching the first ones seen, which include the frequent ones."""
        indices = pc.index_in(splits, self._known_cuts).fill_null(-1).to_numpy().copy()
        cache_misses = splits.filter(indices < 0)
        indices[indices < 0] = len(self._known_cuts) + np.arange(len(cache_misses))
        batches = (
            cache_misses[start : start + _SPLITS_PER_CALL]
            for start in range(0, len(cache_misses), _SPLITS_PER_CALL)
        )
        ids = pa.concat_arrays([self._known_ids, *map(self._encode_cuts, batches)])
        if self._known_cuts.nbytes + cache_misses.nbytes + ids.nbytes <= _CACHE_BYTES:
            self._known_cuts, self._known_ids = (
                pa.concat_arrays([self._known_cuts, cache_misses]),
                ids,
            )
        return ids.take(indices)

    def _encode_cuts(self, splits: pa.Array) -> pa.ListArray:
        (encoding,) = self.tokenizer.encode_batch_fast(
            [splits.to_pylist()], is_pretokenized=True
        )
        ids = np.array(encoding.ids, np.int32)
        byte_offsets = lengths_to_offsets(self._token_lengths[ids])
        return list_array(
            np.searchsorted(byte_offsets, strings_to_bytes(splits)[1]), ids
        )

    def _decode_lists(self, id_lists: pa.Array) -> pa.Array:
        data, byte_offsets = strings_to_bytes(
            self._token_bytes.take(id_lists.flatten().fill_null(-1))
        )
        return bytes_to_strings(
            data, byte_offsets[_list_offsets(id_lists)], pa.binary()
        )


def _list_offsets(lists: pa.Array) -> np.ndarray:
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return text boundaries and offsets where a space or line feed follows a visible character.

    The split pattern never matches or looks across a visible character followed by whitespace.
    """
    is_split = np.zeros(len(data) + 1, bool)
    current_byte = data[2:]
    prev_byte = data[1:-1]
    second_prev_byte = data[:-2]
    is_split[2 : len(data)] = ((current_byte == 0x20) | (current_byte == 0x0A)) & (
        prev_byte > 0x20
    )
    multibyte_indices = np.flatnonzero(is_split[2 : len(data)] & (prev_byte > 0x7F))
    is_split[multibyte_indices + 2] = ~np.isin(
        second_prev_byte[multibyte_indices], _UNICODE_SPACE_BYTES
    )
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)
