"""A SentencePiece model implemented as weighted finite-state transducers over the tropical semiring.

    normaliser    text bytes -> characters, applying the model's rewrite rules and whitespace handling
    lexicon       characters -> ids: a trie of the pieces, with byte fallback for out-of-vocabulary characters
    BPE acceptor  accepts two adjacent pieces only if byte-pair encoding would produce that pair

A text's ids are the output of the shortest path through its composition with all three. A unigram model weights each
piece by its negated score and needs no acceptor. BPE scores are ranks, which are not additive, so every piece has
weight zero and a forbidden pair has infinite weight. A sequence is the byte-pair encoding of its text if and only if
each adjacent pair is, so exactly one path has finite weight (see Berglund, Martens and van der Merwe, 2024).
"""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heappop, heappush
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece.sentencepiece_model_pb2 import (
    ModelProto,
    NormalizerSpec,
    TrainerSpec,
)

from .tasks import operator_cache
from .words import WordCache, to_binary_array, lengths_to_offsets, get_raw_bytes

_Piece = ModelProto.SentencePiece
SPACE_MARK = "▁"
# Sentinel prepended to each text; this byte never occurs in valid UTF-8.
_BEGIN_MARKER = b"\xff"
_START, _WORD, _GAP = range(3)
# Penalty that a unigram model subtracts from its lowest score for an unknown character.
_UNKNOWN_PENALTY = 10


def parse_model(content: bytes) -> ModelProto:
    """Parse a serialised model, rejecting configurations that these transducers would encode incorrectly."""
    model = ModelProto.FromString(content)
    trainer_spec = model.trainer_spec
    if (
        trainer_spec.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM)
        or not trainer_spec.byte_fallback
    ):
        raise ValueError("only BPE and unigram models with byte fallback are supported")
    if (
        trainer_spec.treat_whitespace_as_suffix
        or not model.normalizer_spec.escape_whitespaces
    ):
        raise ValueError(
            "only models that mark spaces at the start of a piece are supported"
        )
    if any(
        piece.type in (_Piece.USER_DEFINED, _Piece.UNUSED) for piece in model.pieces
    ):
        raise ValueError("models with user-defined or unused pieces are not supported")
    return model


class Normaliser:
    """Sequential transducer that applies longest-match rewrite rules, then inserts space markers using three states."""

    def __init__(self, spec: NormalizerSpec):
        charsmap = spec.precompiled_charsmap
        trie_end = 4 + int.from_bytes(charsmap[:4], "little")
        self.has_rules = bool(charsmap)
        self._trie = np.frombuffer(charsmap[4:trie_end], "<u4").tolist()
        self._replacements = charsmap[trie_end:]
        prefix = SPACE_MARK * spec.add_dummy_prefix
        # Transition tables by state: the output before a non-space character, and (output, next state) on a space.
        self._before = {_START: prefix, _WORD: "", _GAP: SPACE_MARK}
        if spec.remove_extra_whitespaces:
            self._on_space = {_START: ("", _START), _WORD: ("", _GAP), _GAP: ("", _GAP)}
        else:
            self._on_space = {
                _START: (prefix + SPACE_MARK, _WORD),
                _WORD: (SPACE_MARK, _WORD),
            }

    def _rewrite(self, data: bytes) -> bytes:
        """Apply the rewrite rules, which the model stores as a double-array trie over bytes."""

        def get_base_offset(unit: int) -> int:
            return unit >> 10 << ((unit & 0x200) >> 6)

        output, start = [], 0
        while start < len(data):
            node = get_base_offset(self._trie[0])
            match = (data[start : start + 1], start + 1)
            for pos in range(start, len(data)):
                unit = self._trie[node := node ^ data[pos]]
                if unit & 0x800000FF != data[pos]:
                    break
                node ^= get_base_offset(unit)
                if unit & 0x100:
                    value = self._trie[node] & 0x7FFFFFFF
                    match = (
                        self._replacements[value : self._replacements.index(0, value)],
                        pos + 1,
                    )
            output.append(match[0])
            start = match[1]
        return b"".join(output)

    def __call__(self, segment: bytes) -> str:
        state = _START if segment.startswith(_BEGIN_MARKER) else _WORD
        data = segment.removeprefix(_BEGIN_MARKER)
        output = []
        for i, word in enumerate(
            (self._rewrite(data) if self.has_rules else data).decode().split(" ")
        ):
            if i:
                emitted, state = self._on_space[state]
                output.append(emitted)
            if word:
                output.append(self._before[state] + word)
                state = _WORD
        return "".join(output)


class BpeAcceptor:
    """Acceptor for valid byte-pair encodings. The state is the previous piece, and arcs are computed lazily."""

    def __init__(self, ranks: dict[str, float]):
        self._ranks = ranks
        self._steps = lru_cache(1 << 16)(self._steps)
        self.allows = lru_cache(1 << 18)(self.allows)

    def _steps(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, merge rank) before each merge in a piece, then a final infinite-rank step."""
        symbols, steps = list(piece), []
        while True:
            merges = (
                (self._ranks.get(left + right, inf), pos)
                for pos, (left, right) in enumerate(pairwise(symbols))
            )
            rank, pos = min(merges, default=(inf, 0))
            steps.append((symbols[0], symbols[-1], rank))
            if rank == inf:
                return steps
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]

    def allows(self, previous: str, piece: str) -> bool:
        """Check that `piece` merges fully from its characters and no merge across its left boundary takes priority."""
        right_steps = self._steps(piece)
        if right_steps[-1][0] != piece or not previous:
            return right_steps[-1][0] == piece
        left_steps = self._steps(previous)
        left_idx = 0
        right_idx = 0
        while True:
            (_, last_symbol, left_rank), (first_symbol, _, right_rank) = (
                left_steps[left_idx],
                right_steps[right_idx],
            )
            boundary_rank = self._ranks.get(last_symbol + first_symbol, inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_idx += 1
            elif left_rank < inf:
                left_idx += 1
            else:
                return True


class PieceEncoder:
    """The composed transducer. States are built lazily, only when an input reaches them."""

    def __init__(self, model: ModelProto):
        indexed_pieces = list(enumerate(model.pieces))
        normal_pieces = {
            piece.piece: (id_, -piece.score)
            for id_, piece in indexed_pieces
            if piece.type == _Piece.NORMAL
        }
        costs = {text: cost for text, (_, cost) in normal_pieces.items()}
        is_bpe = model.trainer_spec.model_type == TrainerSpec.BPE
        self._normalise = Normaliser(model.normalizer_spec)
        self._order = BpeAcceptor(costs) if is_bpe else None
        self._ids = {text: (id_,) for text, (id_, _) in normal_pieces.items()}
        self._byte_ids = {
            int(piece.piece[1:-1], 16): id_
            for id_, piece in indexed_pieces
            if piece.type == _Piece.BYTE
        }
        self._fallback_weight = (
            0.0 if is_bpe else max(costs.values()) + _UNKNOWN_PENALTY
        )
        # Lexicon states are piece prefixes, each mapped to its final weight (infinite unless it is a complete piece).
        self._lexicon = {
            text[:end]: inf for text in normal_pieces for end in range(2, len(text))
        }
        self._lexicon |= dict.fromkeys(normal_pieces, 0.0) if is_bpe else costs
        self._separable = self._separable_bytes()
        self._cache = WordCache(
            lambda segments: [
                self.shortest_path(self._normalise(segment)) for segment in segments
            ]
        )

    def _separable_bytes(self) -> np.ndarray:
        """Flag the byte pairs that are safe split points: no piece spans them and the normaliser is in state `_WORD`."""
        separable = np.ones((256, 256), bool)
        for left, right in {pair for text in self._ids for pair in pairwise(text)}:
            for variant in {right, right.replace(SPACE_MARK, " ")}:
                separable[left.encode()[-1], variant.encode()[0]] = False
        separable[[ord(" "), ord(_BEGIN_MARKER)], :] = separable[:, 0x80:0xC0] = False
        if self._normalise.has_rules:
            separable[:0x21] = separable[0x7F:] = separable[:, :0x20] = separable[
                :, 0x21:
            ] = False
        separable[:, ord(_BEGIN_MARKER)] = True
        return separable.ravel()

    def shortest_path(self, text: str) -> list[int]:
        """Run Dijkstra's algorithm over (position, last piece) states, breaking cost ties by furthest position."""
        lexicon = self._lexicon
        acceptor = self._order
        text_len = len(text)
        visited = set()
        frontier = []
        cost = 0.0
        pos = 0
        last_piece = ""
        path = None
        while pos < text_len:
            weight = lexicon.get(text[pos], self._fallback_weight)
            end = pos + 1
            while weight is not None:
                if weight < inf:
                    heappush(frontier, (cost + weight, -end, pos, last_piece, path))
                end += 1
                weight = lexicon.get(text[pos:end]) if end <= text_len else None
            while True:
                cost, pos, start, previous, path = heappop(frontier)
                piece = text[start : (pos := -pos)]
                last_piece = piece if acceptor else ""
                if (pos, last_piece) not in visited and (
                    not acceptor or acceptor.allows(previous, piece)
                ):
                    break
            visited.add((pos, last_piece))
            path = (piece, path)
        ids: list[int] = []
        while path:
            piece, path = path
            ids += self._ids.get(piece) or [
                self._byte_ids[byte] for byte in piece.encode()[::-1]
            ]
        return ids[::-1]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets that delimit each text.

        A shortest path decomposes into shortest paths between the points that all paths pass through. Texts are split
        at those points so that repeated segments can be served from the cache without a search.
        """
        data, offsets = get_raw_bytes(
            pc.binary_join_element_wise(_BEGIN_MARKER, texts.cast(pa.binary()), b"")
        )
        split_points = (
            np.flatnonzero(
                self._separable.take(data[:-1].astype(np.uint16) << 8 | data[1:])
            )
            + 1
        )
        segment_offsets = np.concatenate([[0], split_points, [len(data)]])
        return self._cache.encode(
            to_binary_array(data, segment_offsets),
            np.searchsorted(segment_offsets, offsets),
        )


class PieceDecoder:
    """The inverse transducer. It has two states because the leading space is stripped from a text's first piece."""

    def __init__(self, model: ModelProto):
        def get_surface_form(piece: _Piece, is_first: bool) -> bytes:
            if piece.type == _Piece.NORMAL:
                return (
                    piece.piece.removeprefix(SPACE_MARK * is_first)
                    .replace(SPACE_MARK, " ")
                    .encode()
                )
            if piece.type == _Piece.BYTE:
                return bytes.fromhex(piece.piece[3:-1])
            return (
                model.trainer_spec.unk_surface.encode()
                if piece.type == _Piece.UNKNOWN
                else b""
            )

        strip_leading_space = (
            model.normalizer_spec.add_dummy_prefix
            or model.normalizer_spec.remove_extra_whitespaces
        )
        self._surfaces = pa.array(
            [
                get_surface_form(piece, is_first)
                for is_first in (False, strip_leading_space)
                for piece in model.pieces
            ]
        )
        self._is_spoken = np.array(
            [piece.type != _Piece.CONTROL for piece in model.pieces]
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode the id sequences delimited by `offsets`, replacing each invalid UTF-8 byte with U+FFFD."""
        n_pieces = len(self._is_spoken)
        if len(ids) and not 0 <= ids.min() <= ids.max() < n_pieces:
            raise ValueError(f"the model has only the ids 0 to {n_pieces - 1}")
        is_non_control = self._is_spoken.take(ids)
        arcs = ids[is_non_control]
        offsets = lengths_to_offsets(is_non_control)[offsets]
        arcs[offsets[:-1][np.diff(offsets) > 0]] += n_pieces
        data, ends = get_raw_bytes(self._surfaces.take(arcs))
        text_bytes = to_binary_array(data, ends[offsets])
        try:
            return text_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                value.decode(errors="surrogateescape")
                for value in text_bytes.to_pylist()
            )
            return pa.array(
                [re.sub("[\udc80-\udcff]", "\ufffd", text) for text in escaped]
            )


@operator_cache
def compile_model(content: bytes) -> tuple[PieceEncoder, PieceDecoder]:
    """Build the encoder and decoder for a serialised model."""
    model = parse_model(content)
    return PieceEncoder(model), PieceDecoder(model)
