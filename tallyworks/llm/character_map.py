"""The character map of a SentencePiece normaliser, such as NFKC, as a byte-level transducer."""

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa

# An arc is (target state, replacement bytes); the replacement is None unless a rule ends there.
Arc = tuple[int, bytes | None]


class CharacterMap:
    """Applies the longest matching rule at each position, leaving unmatched bytes unchanged.

    ``charsmap`` is the precompiled map from a model file: the size of a double-array trie, the
    trie itself, and the rules' null-terminated replacement strings.
    """

    def __init__(self, charsmap: bytes) -> None:
        trie_size = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap, "<u4", trie_size // 4, offset=4)
        self.start, self.arcs = _decode_trie_arcs(units, charsmap[4 + trie_size :])
        rule_bytes = {
            byte
            for state, state_arcs in self.arcs.items()
            for byte, (_, output) in state_arcs.items()
            if state != self.start or output is not None
        }
        # Most ASCII characters only ever appear at the start of a rule, so skip runs of them.
        active_bytes = re.escape(bytes(sorted(rule_bytes | set(range(0x80, 0x100)))))
        self.active_runs = re.compile(b"(?s).?[" + active_bytes + b"]+")

    def rewrite(self, texts: pa.Array) -> pa.Array:
        """Apply the character map to each text, treating null as an empty string."""
        utf8 = texts.fill_null("").cast(pa.binary()).to_pylist()
        rewritten = [self.active_runs.sub(self._rewritten, text) for text in utf8]
        return pa.array(rewritten, pa.string())

    def _rewritten(self, match: re.Match[bytes]) -> bytes:
        run, chunks, start = match[0], [], 0
        while start < len(run):
            state = self.start
            output = run[start : start + 1]
            end = start + 1
            for pos in range(start, len(run)):
                if not (arc := self.arcs[state].get(run[pos])):
                    break
                state, rule_output = arc
                if rule_output is not None:
                    output, end = rule_output, pos + 1
            chunks.append(output)
            start = end
        return b"".join(chunks)


def _decode_trie_arcs(
    units: np.ndarray, outputs: bytes
) -> tuple[int, dict[int, dict[int, Arc]]]:
    """Decode a double-array trie into its start state and each state's arcs, keyed by input byte.

    The arc for a state and a byte is the unit at index ``state ^ byte``. Its low byte stores the
    input byte, bit 8 marks the end of a rule, and bits 10 and up hold the XOR offset to the next
    state, multiplied by 256 if bit 9 is set. A unit with its top bit set instead holds an offset
    into ``outputs``.
    """
    targets = (
        np.arange(len(units)) ^ ((units >> 10) << ((units & 0x200) >> 6))
    ).tolist()
    values = units.tolist()
    outgoing = defaultdict(list)
    for index, unit in enumerate(values):
        if unit < 1 << 31 and unit & 0xFF:
            outgoing[index ^ (unit & 0xFF)].append(index)

    def decode_arc(index: int) -> Arc:
        if not values[index] & 0x100:
            return targets[index], None
        offset = values[targets[index]] & ~(1 << 31)
        return targets[index], outputs[offset : outputs.index(0, offset)]

    arcs, stack = {}, [targets[0]]
    while stack:
        if (state := stack.pop()) not in arcs:
            arcs[state] = {
                values[index] & 0xFF: decode_arc(index) for index in outgoing[state]
            }
            stack += [target for target, _ in arcs[state].values()]
    return targets[0], arcs
