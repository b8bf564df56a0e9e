"""A SentencePiece model compiled into a weighted finite-state transducer.

The transducer is a composition of three parts:

* the normaliser, which rewrites whitespace after the model's character map, if any, is applied;
* the lexicon, a trie of the pieces that loops back to its root, with a fallback arc that encodes an
  unknown character as bytes, or as the unknown piece if the model has no byte pieces;
* for BPE models, an acceptor for the pairs of pieces that can be adjacent after merging.

Weights are in the tropical semiring: they add along a path, and the minimum-weight path is chosen.
A unigram piece's weight is its negative log probability. BPE scores are merge ranks, which cannot
be meaningfully summed, so a BPE arc has weight 0 if the acceptor allows it and infinity otherwise.
The only remaining path is the one BPE merging would produce (Berglund and van der Merwe 2023).
"""

from collections.abc import Iterator
from math import inf

import numpy as np

from tallyworks.llm.character_map import CharacterMap
from tallyworks.llm.piece_model import BYTE, NORMAL, UNKNOWN, PieceModel
from tallyworks.llm.texts import SPACE, code_points

SPACE_MARK = "▁"
# Extra weight of an unknown character, relative to the least likely piece.
FALLBACK_PENALTY = 10.0
PAIR_TABLE_BITS = 22
# Limits of the suffix path cache: maximum entries, and maximum suffix length in characters.
TAIL_CACHE_SIZE = 200_000
TAIL_LENGTH = 16

# Normaliser states: no output yet, output emitted, and whitespace pending.
START, TEXT, GAP = range(3)
# Sentinel key under which a trie node stores the arc that completes a piece.
END_OF_PIECE = ""

# A path is a linked list of (total weight, first piece, remaining path).
Path = tuple[float, str, "Path | None"]
FINAL_PATH: Path = (0.0, "", None)
NO_PATH: Path = (inf, "", None)


class PieceTransducer:
    """The compiled transducer. It is composed with the input lazily, during the search."""

    def __init__(self, model: PieceModel) -> None:
        vocab = list(enumerate(zip(model.pieces, model.scores, model.types)))
        self.ids = {
            piece: piece_id for piece_id, (piece, _, kind) in vocab if kind == NORMAL
        }
        self.costs = {
            piece: -model.scores[piece_id] for piece, piece_id in self.ids.items()
        }
        self.byte_ids = {
            int(piece[3:5], 16): i for i, (piece, _, kind) in vocab if kind == BYTE
        }
        self.unknown_id = model.types.index(UNKNOWN)
        self.is_bpe = model.is_bpe
        self.fallback_weight = (
            0.0 if model.is_bpe else max(self.costs.values()) + FALLBACK_PENALTY
        )
        self.character_map = (
            CharacterMap(model.character_map) if model.character_map else None
        )
        self.normaliser = _build_normaliser_arcs(model)
        self.trie: dict = {}
        for piece, cost in self.costs.items():
            node = self.trie
            for character in piece:
                node = node.setdefault(character, {})
            node[END_OF_PIECE] = (piece, 0.0 if model.is_bpe else cost)
        codepoints, offsets = code_points(list(self.ids))
        self.joined_pairs = np.zeros(1 << PAIR_TABLE_BITS, bool)
        self.joined_pairs[
            np.delete(_hash_character_pairs(codepoints), offsets[1:-1] - 1)
        ] = True
        self.longest_piece = max(map(len, self.ids))
        self._tails: dict[str, Path] = {}
        self._histories: dict[str, list[tuple[str, str, float]]] = {}

    def may_cut(self, codepoints: np.ndarray) -> np.ndarray:
        """Return a mask of the safe split points between adjacent characters.

        A split is safe where no piece contains the pair and no space is pending, because every
        path then passes through the same state. The resulting segments can be deduplicated and
        searched independently.
        """
        return ~self.joined_pairs[_hash_character_pairs(codepoints)] & (
            codepoints[:-1] != SPACE
        )

    def shortest_path(self, segment: str, is_text_start: bool) -> list[int]:
        """Return the token IDs along the minimum-weight path for ``segment``."""
        ids = []
        _, piece, rest = self._lightest(
            self._normalised(segment, START if is_text_start else TEXT)
        )
        while piece:
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.byte_ids:
                ids += [self.byte_ids[byte] for byte in piece.encode()]
            else:
                ids.append(self.unknown_id)
            _, piece, rest = rest
        return ids

    def _lightest(self, symbols: str) -> Path:
        """Find the minimum-weight path for ``symbols`` by dynamic programming.

        A state's distance is the minimum, over its arcs, of arc weight plus remaining distance.
        States are expanded lazily. The best path from a state does not depend on the preceding
        input, so paths for short suffixes are cached across calls.
        """
        length, cache = len(symbols), self._tails
        paths = {length: FINAL_PATH}
        stack = [0] if symbols else []
        while stack:
            start, best = stack[-1], NO_PATH
            for piece, weight in self._arcs(symbols, start):
                end = start + len(piece)
                rest = paths.get(end) or (
                    length - end <= TAIL_LENGTH and cache.get(symbols[end:])
                )
                if not rest:
                    stack.append(end)
                    break
                if self.is_bpe and not self._accepts(piece, rest[1]):
                    continue
                if weight + rest[0] < best[0]:
                    best = (weight + rest[0], piece, rest)
                if best[0] == 0:
                    break
            if stack[-1] == start:
                paths[stack.pop()] = best
                if (
                    start
                    and length - start <= TAIL_LENGTH
                    and len(cache) < TAIL_CACHE_SIZE
                ):
                    cache[symbols[start:]] = best
        return paths[0]

    def _arcs(self, symbols: str, start: int) -> Iterator[tuple[str, float]]:
        """Return the lexicon's (piece, weight) arcs that match at ``start``, longest first."""
        arcs = (
            []
            if symbols[start] in self.ids
            else [(symbols[start], self.fallback_weight)]
        )
        node = self.trie
        for character in symbols[start : start + self.longest_piece]:
            if not (node := node.get(character)):
                break
            if END_OF_PIECE in node:
                arcs.append(node[END_OF_PIECE])
        return reversed(arcs)

    def _normalised(self, segment: str, state: int) -> str:
        """Normalise whitespace. Non-space characters loop on one state, so a word is one step."""
        parts = []
        for index, word in enumerate(segment.split(" ")):
            if index:
                output, state = self.normaliser[state, True]
                parts.append(output)
            if word:
                output, state = self.normaliser[state, False]
                parts += output, word
        return "".join(parts)

    def _accepts(self, piece: str, next_piece: str) -> bool:
        """Check whether BPE merging of the concatenated pieces yields the same two pieces.

        The merges within each piece are replayed in rank order, leftmost first. The pair is
        rejected if a merge across the boundary would take priority over the next internal merge.
        """
        histories, costs = self._histories, self.costs
        left_steps = histories.get(piece) or self._history(piece)
        if left_steps[-1][0] != piece:
            return False
        if not next_piece:
            return True
        left_steps = iter(left_steps)
        right_steps = iter(histories[next_piece])
        (_, left, left_rank), (right, _, right_rank) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_rank = costs.get(left + right, inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right, _, right_rank = next(right_steps)
            elif left_rank < inf:
                _, left, left_rank = next(left_steps)
            else:
                return True

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Compute and cache (first part, last part, next merge rank) for each BPE merge step."""
        parts = list(piece)
        history = self._histories.setdefault(piece, [])
        while True:
            ranks = [self.costs.get(a + b, inf) for a, b in zip(parts, parts[1:])]
            rank = min(ranks, default=inf)
            history.append((parts[0], parts[-1], rank))
            if rank == inf:
                return history
            index = ranks.index(rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]


def _build_normaliser_arcs(
    model: PieceModel,
) -> dict[tuple[int, bool], tuple[str, int]]:
    """Build the transition table that maps (state, is_space) to (output, next state).

    A non-space character is copied through after the transition's output.
    """
    prefix = SPACE_MARK if model.add_dummy_prefix else ""
    arcs = {
        (START, False): (prefix, TEXT),
        (TEXT, False): ("", TEXT),
        (GAP, False): (SPACE_MARK, TEXT),
    }
    if model.remove_extra_whitespaces:
        return arcs | {
            (START, True): ("", START),
            (TEXT, True): ("", GAP),
            (GAP, True): ("", GAP),
        }
    return arcs | {
        (START, True): (prefix + SPACE_MARK, TEXT),
        (TEXT, True): (SPACE_MARK, TEXT),
    }


def _hash_character_pairs(codepoints: np.ndarray) -> np.ndarray:
    """Hash each adjacent character pair to a table slot. A collision only loses a split point."""
    unescaped = np.where(codepoints == ord(SPACE_MARK), np.uint32(SPACE), codepoints)
    return (unescaped[:-1] * np.uint32(2053) + unescaped[1:]) & np.uint32(
        (1 << PAIR_TABLE_BITS) - 1
    )
