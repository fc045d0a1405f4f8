"""SentencePiece tokenization that maps each piece to its byte offsets in the original text."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from holdfast.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE, SPACE_SYMBOL = 0x20, "▁"

# Field numbers and enum values from the model file's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE, _USER_DEFINED = 3, 4
_SPACE_AS_SUFFIX = 24
_CHARACTER_MAP, _ADD_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
# Appending this to a model clears its character map and disables the dummy prefix and extra whitespace removal.
_NO_NORMALIZATION = bytes([0x1A, 6, 0x12, 0, 0x18, 0, 0x20, 0])


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, message[position - size : position]


class CharacterMap:
    """A model's compiled normalization rules: a double-array trie mapping byte strings to their replacements."""

    def __init__(self, compiled: bytes):
        trie_size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4 : 4 + trie_size], "<u4").astype(np.int64)
        self._labels = units & 0x800000FF
        self._ends_rule = (units & 0x100) > 0
        self._values = units & 0x7FFFFFFF
        self._children = np.arange(len(units)) ^ (
            (units >> 10) << ((units & 0x200) >> 6)
        )
        self.replacements = np.frombuffer(compiled[4 + trie_size :], np.uint8)
        self._terminators = np.flatnonzero(self.replacements == 0)

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start and end offsets of the leftmost-longest rule matches and of their replacements."""
        if not len(self._labels):
            return (np.empty(0, np.intp),) * 4
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        text_ends = offsets[np.searchsorted(offsets, starts, "right")]
        ends = np.zeros(len(starts), np.intp)
        replacement_starts = np.zeros(len(starts), np.intp)
        active = np.arange(len(starts))
        nodes = np.zeros(len(starts), np.intp)
        depth = 0
        while len(active):
            byte = data[starts[active] + depth]
            nodes = self._children[nodes] ^ byte
            depth = depth + 1
            is_prefix = self._labels[nodes] == byte
            is_match = is_prefix & self._ends_rule[nodes]
            ends[active[is_match]] = starts[active[is_match]] + depth
            replacement_starts[active[is_match]] = self._values[
                self._children[nodes[is_match]]
            ]
            can_extend = is_prefix & (starts[active] + depth < text_ends[active])
            active = active[can_extend]
            nodes = nodes[can_extend]

        starts = starts[ends > 0]
        replacement_starts = replacement_starts[ends > 0]
        ends = ends[ends > 0]
        is_selected = np.ones(len(starts), bool)
        for match_index in np.flatnonzero(ends[:-1] > starts[1:]):
            if is_selected[match_index]:
                is_selected[
                    match_index + 1 : np.searchsorted(starts, ends[match_index])
                ] = False
        replacement_starts = replacement_starts[is_selected]
        return (
            starts[is_selected],
            ends[is_selected],
            replacement_starts,
            self._terminators[np.searchsorted(self._terminators, replacement_starts)],
        )


class PieceModel:
    """Tokenizer that normalizes text while tracking source byte offsets, then segments it with SentencePiece."""

    def __init__(self, serialized: bytes):
        fields = list(_fields(serialized))
        trainer_spec, normalizer_spec = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        self._serialized = serialized
        self._map = CharacterMap(normalizer_spec.get(_CHARACTER_MAP, b""))
        self._adds_prefix = normalizer_spec.get(_ADD_PREFIX, 1)
        self._squeezes = normalizer_spec.get(_SQUEEZE_SPACES, 1)
        piece_types = (
            dict(_fields(piece)).get(_PIECE_TYPE)
            for field_number, piece in fields
            if field_number == _PIECES
        )
        has_exempt_symbols = (
            normalizer_spec.get(_CHARACTER_MAP) or self._squeezes
        ) and _USER_DEFINED in piece_types
        if (
            has_exempt_symbols
            or trainer_spec.get(_SPACE_AS_SUFFIX)
            or not normalizer_spec.get(_ESCAPE_SPACES, 1)
        ):
            raise ValueError(
                "Spaces as suffixes, unescaped spaces and symbols exempt from rules aren't supported"
            )

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a model file, by default DEFAULT_MODEL in $TOKENIZER_DIR. Executors don't need the file."""
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )

    def encode(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened piece ids, their start and end bytes within each text, and per-text piece offsets."""
        normalized, source_positions, offsets, text_ends = self.normalize(
            *flatten_bytes(texts)
        )
        sentences = [
            normalized[start:stop].tobytes()
            for start, stop in zip(offsets, offsets[1:])
        ]
        ids_by_text = self._segmenter.encode_as_numpy(sentences, num_threads=1)
        ids, piece_offsets = np.concatenate(ids_by_text), lengths_to_offsets(
            [len(ids) for ids in ids_by_text]
        )

        sizes = self._piece_sizes[ids]
        unk_indices = np.flatnonzero(ids == self._segmenter.unk_id())
        for text_index in np.unique(
            np.searchsorted(piece_offsets, unk_indices, "right") - 1
        ):
            pieces = self._segmenter.encode(sentences[text_index], out_type=str)
            sizes[piece_offsets[text_index] : piece_offsets[text_index + 1]] = [
                _piece_byte_length(piece) for piece in pieces
            ]

        starts = source_positions[np.cumsum(sizes) - sizes]
        ends = np.roll(starts, -1)
        non_empty = np.diff(piece_offsets) > 0
        ends[piece_offsets[1:][non_empty] - 1] = text_ends[non_empty]
        return ids, starts, ends, piece_offsets

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        ids_by_text = (ids[start:stop] for start, stop in zip(offsets, offsets[1:]))
        return pa.array(
            [
                self._decoder.decode(piece_ids) if len(piece_ids) else ""
                for piece_ids in ids_by_text
            ],
            pa.string(),
        )

    def normalize(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the normalized bytes, their source positions, per-text offsets and each text's source end position.

        A byte's source position is the start, within its original text, of the character or rule match that
        produced it. Spaces are not escaped.
        """
        positions = np.arange(len(data), dtype=np.int32)
        source_positions = np.maximum.accumulate(positions * (data & 0xC0 != 0x80))
        starts, ends, replacement_starts, replacement_ends = self._map.matches(
            data, offsets
        )
        is_space = data == SPACE
        if len(starts):
            sizes = np.ones(len(data), np.intp)
            replaced = concat_ranges(starts, ends - starts)
            maps_to_space = (replacement_ends - replacement_starts == 1) & (
                self._map.replacements[replacement_starts] == SPACE
            )
            sizes[replaced], is_space[replaced] = 0, np.repeat(
                maps_to_space, ends - starts
            )
            sizes[starts], positions[starts] = (
                replacement_ends - replacement_starts,
                len(data) + replacement_starts,
            )
            data = np.concatenate([data, self._map.replacements])[
                concat_ranges(positions, sizes)
            ]
            source_positions = np.repeat(source_positions, sizes)

        if self._squeezes:
            data, source_positions = _remove_extra_spaces(
                data, source_positions, np.searchsorted(source_positions, offsets)
            )
        data, source_positions = _replace_space_symbols(data, source_positions)
        text_ends = offsets[1:].copy()
        normalized_offsets = np.searchsorted(source_positions, offsets)
        if self._squeezes:
            non_space_counts = np.cumsum(data != SPACE)
            text_indices = offsets_to_row_indices(normalized_offsets)
            is_trailing = (data == SPACE) & (
                non_space_counts
                == non_space_counts[normalized_offsets[1:][text_indices] - 1]
            )
            np.minimum.at(
                text_ends, text_indices[is_trailing], source_positions[is_trailing]
            )
            data = data[~is_trailing]
            source_positions = source_positions[~is_trailing]
            normalized_offsets = np.searchsorted(source_positions, offsets)

        if self._adds_prefix:
            non_empty = np.diff(normalized_offsets if self._squeezes else offsets) > 0
            text_starts = normalized_offsets[:-1][non_empty]
            prefix_sources = offsets[:-1][non_empty]
            if self._squeezes:
                non_space_positions = np.flatnonzero(~is_space)
                prefix_sources = non_space_positions[
                    np.searchsorted(non_space_positions, prefix_sources)
                ]
            data = np.insert(data, text_starts, SPACE)
            source_positions = np.insert(source_positions, text_starts, prefix_sources)
            normalized_offsets = normalized_offsets + lengths_to_offsets(non_empty)
        source_positions = source_positions - np.repeat(
            offsets[:-1].astype(np.int32), np.diff(normalized_offsets)
        )
        return data, source_positions, normalized_offsets, text_ends - offsets[:-1]

    @cached_property
    def _decoder(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)

    @cached_property
    def _segmenter(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized + _NO_NORMALIZATION)

    @cached_property
    def _piece_sizes(self) -> np.ndarray:
        """Length of each piece in normalized bytes, indexed by piece id."""
        ids = list(range(self._segmenter.vocab_size()))
        return np.where(
            self._segmenter.is_byte(ids),
            1,
            [_piece_byte_length(piece) for piece in self._segmenter.id_to_piece(ids)],
        )


def _piece_byte_length(piece: str) -> int:
    return len(piece.replace(SPACE_SYMBOL, " ").encode())


def _remove_extra_spaces(
    data: np.ndarray, source_positions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Strip leading spaces from each character or replacement that starts a text or follows a space."""
    is_space = data == SPACE
    positions = np.arange(len(data))
    after_space = np.concatenate([[True], is_space])
    after_space[offsets] = True
    unit_start = np.maximum.accumulate(
        positions * (np.diff(source_positions, prepend=-1) != 0)
    )
    last_non_space = np.maximum.accumulate(np.where(is_space, -1, positions))
    keep_mask = (last_non_space >= unit_start) | ~after_space[unit_start]
    return data[keep_mask], source_positions[keep_mask]


def _replace_space_symbols(
    data: np.ndarray, source_positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace SPACE_SYMBOL with a plain space, since the model treats them as identical."""
    first, second, third = SPACE_SYMBOL.encode()
    starts = np.flatnonzero(data[:-2] == first)
    starts = starts[(data[starts + 1] == second) & (data[starts + 2] == third)]
    if not len(starts):
        return data, source_positions
    data = data.copy()
    continuation_positions = np.concatenate([starts + 1, starts + 2])
    data[starts] = SPACE
    return np.delete(data, continuation_positions), np.delete(
        source_positions, continuation_positions
    )
