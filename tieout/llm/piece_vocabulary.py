"""An array-backed SentencePiece vocabulary: piece bytes, log-probabilities and a trie."""

from collections import defaultdict
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

_SPACE_MARK = "▁"
# A test string that any normalisation or whitespace trimming would change.
_NORMALIZATION_PROBE = " Ａ  ﬁ\t"


class PieceMatches(NamedTuple):
    """The start offsets and ids of matched pieces with the same byte length."""

    length: int
    starts: np.ndarray
    pieces: np.ndarray


class PieceVocabulary:
    """The vocabulary of a model with byte fallback and no text normalisation.

    Such a model can encode and decode any text losslessly. Unigram model scores are already
    log-probabilities. BPE model scores are ranks, and are converted using Zipf's law.
    """

    def __init__(self, model_path: str) -> None:
        model = SentencePieceProcessor(model_file=model_path)
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        preserves_text = model.normalize(
            _NORMALIZATION_PROBE
        ) == f" {_NORMALIZATION_PROBE}".replace(" ", _SPACE_MARK)
        if not preserves_text or model.unk_id() in self.byte_ids:
            raise ValueError(
                f"{model_path} lacks byte fallback, or normalises its input"
            )

        piece_bytes = [b""] * len(model)
        for byte, piece_id in enumerate(self.byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        for piece_id in normal_ids:
            piece_bytes[piece_id] = (
                model.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
            )
        self._spellings = pa.array([*piece_bytes, b""], pa.binary())
        byte_pairs = [a << 8 | b for piece in piece_bytes for a, b in pairwise(piece)]
        self._in_no_piece = np.bincount(byte_pairs, minlength=2**16) == 0

        self.scores = np.array(
            [model.get_score(piece_id) for piece_id in range(len(model))]
        )
        if (self.scores == np.round(self.scores)).all():
            frequencies = 1 / np.arange(1, len(model) + 1)
            self.scores = np.log(frequencies / frequencies[normal_ids].sum())
        self.scores[self.byte_ids] = self.scores[normal_ids].min()
        self._build_trie({piece_bytes[piece_id]: piece_id for piece_id in normal_ids})

    def _build_trie(self, piece_to_id: dict[bytes, int]) -> None:
        """Build a double-array trie: a child is at base[parent] + byte and records its parent."""
        children = defaultdict(set)
        for piece in piece_to_id:
            for length, byte in enumerate(piece):
                children[piece[:length]].add(byte)
        size = 512 + sum(
            max(next_bytes) - min(next_bytes) + 1 for next_bytes in children.values()
        )
        self._bases = np.zeros(size, np.int32)
        self._parents, self._pieces = np.full((2, size), -1, np.int32)
        states, next_free = {b"": 0}, 256
        for prefix in sorted(children, key=len):
            self._bases[states[prefix]] = base = next_free - min(children[prefix])
            next_free = base + max(children[prefix]) + 1
            for byte in children[prefix]:
                states[prefix + bytes([byte])] = base + byte
                self._parents[base + byte] = states[prefix]
        self._pieces[[states[piece] for piece in piece_to_id]] = list(
            piece_to_id.values()
        )

    def splits(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent byte pairs that do not occur in any piece."""
        return self._in_no_piece.take(data[:-1].astype(np.uint16) << 8 | data[1:])

    def matches(self, data: np.ndarray) -> list[PieceMatches]:
        """Find all piece matches in UTF-8 `data`, shortest first.

        The data must end with a sentinel byte that occurs in no piece. A character without its own
        piece is matched using byte fallback.
        """
        piece_matches = []
        is_continuation_byte = data >> 6 == 0b10
        starts = np.arange(len(data))
        states = np.zeros(len(data), np.int32)
        in_first_character, needs_fallback = np.ones((2, len(data)), bool)
        for length in count(1):
            children = self._bases.take(states) + data[length - 1 :].take(starts)
            if not len(
                active := np.flatnonzero(self._parents.take(children) == states)
            ):
                break
            starts = starts.take(active)
            states = children.take(active)
            piece_ids = self._pieces.take(states)
            terminals = np.flatnonzero(piece_ids >= 0)
            piece_matches.append(
                PieceMatches(
                    length,
                    match_starts := starts.take(terminals),
                    piece_ids.take(terminals),
                )
            )
            needs_fallback[match_starts[in_first_character.take(match_starts)]] = False
            in_first_character[:-length] &= is_continuation_byte[length:]
        fallback_starts = np.flatnonzero(needs_fallback)
        return [
            PieceMatches(1, fallback_starts, self.byte_ids[data[fallback_starts]]),
            *piece_matches,
        ]

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, removing the leading space added by encoding.

        Control, null and out-of-vocabulary ids are skipped. A null list stays null.
        """
        flat_ids = ids.values.fill_null(-1).to_numpy()
        empty_id = len(self._spellings) - 1
        valid_ids = np.where((flat_ids < 0) | (flat_ids > empty_id), empty_id, flat_ids)
        piece_bytes = pa.ListArray.from_arrays(
            ids.offsets, self._spellings.take(valid_ids)
        )
        joined = pc.if_else(ids.is_valid(), pc.binary_join(piece_bytes, b""), None)
        trimmed = pc.binary_replace_slice(joined, 0, 1, b"")
        return pc.if_else(pc.starts_with(joined, " "), trimmed, joined)
