"""The merges of byte-level BPE as a deterministic transducer over bytes, whose transitions carry token counts.

A row of tokens is the encoding of its bytes exactly if every two neighbours are the encoding of theirs (Berglund,
Martens and van der Merwe, "Constructing a BPE tokenization DFA", 2024). So an automaton can guess where tokens end
and check each against the one before. The subset construction makes it deterministic: a state is the set of guesses
that are still open. There are far too many states to list, so transitions are compiled when text first takes them.
"""

import zlib
from array import array
from collections.abc import Mapping, Sequence

import numpy as np

from shopstrata.llm.batches import split_by_size

# The transition table is reset once it exceeds this many states, which bounds memory without affecting results.
MAX_STATES = 300_000

_BYTES_PER_RUN = 1 << 16
_MIN_LANES = 16
_NO_TOKEN = -1
_START = _ROOT = 1
_COUNT_BITS = 11
_COUNT_BIAS = 1 << _COUNT_BITS - 1


class BpeMerger:
    """BPE encoder for text pieces. ``tokens`` maps token bytes to ids, and ``merges`` lists pairs in rank order."""

    def __init__(
        self,
        tokens: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        max_states: int,
    ) -> None:
        vocab_size = max(tokens.values()) + 1
        self._max_states = max_states
        self._ranks = {
            tokens[left] << 32 | tokens[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        self._made_at, self._left, self._right = (
            array("i", [-1]) * vocab_size for _ in range(3)
        )
        reachable = {text: token for text, token in tokens.items() if len(text) == 1}
        for rank, (left, right) in enumerate(merges):
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(reachable[left], reachable[right], rank)
            ):
                token = reachable[left + right] = tokens[left + right]
                self._made_at[token], self._left[token], self._right[token] = (
                    rank,
                    reachable[left],
                    reachable[right],
                )

        self.token_bytes = np.zeros(vocab_size, np.int64)
        self.token_bytes[list(reachable.values())] = [len(text) for text in reachable]
        prefixes = sorted(
            {text[:length] for text in reachable for length in range(len(text))}
        )
        trie_nodes = {prefix: node for node, prefix in enumerate(prefixes, _ROOT)}
        self._longer = {
            trie_nodes[prefix[:-1]] << 8 | prefix[-1]: node
            for prefix, node in trie_nodes.items()
            if prefix
        }
        self._completed = {
            trie_nodes[text[:-1]] << 8 | text[-1]: token
            for text, token in reachable.items()
        }
        self._guess_ends = array("i")

    def run(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each byte of each piece, the token count delta and the last token of the encoding so far.

        The delta is zero or negative when a byte causes earlier tokens to merge.
        """
        count_deltas = np.empty(len(data), np.int32)
        last_tokens = np.empty(len(data), np.int32)

        def record_outputs(
            positions: np.ndarray | slice, entries: np.ndarray
        ) -> np.ndarray:
            count_deltas[positions] = (entries & 2 * _COUNT_BIAS - 1) - _COUNT_BIAS
            last_tokens[positions] = self._last_token[entries >> _COUNT_BITS]
            return entries >> _COUNT_BITS

        for span in split_by_size(np.diff(offsets), _BYTES_PER_RUN):
            self._make_room(_START)
            positions, ends = offsets[:-1][span], offsets[1:][span]
            states = np.full(len(positions), _START)
            while len(positions) >= _MIN_LANES:
                states = record_outputs(
                    positions, self._follow_all(states, data[positions])
                )
                active = positions + 1 < ends
                positions, ends, states = (
                    positions[active] + 1,
                    ends[active],
                    states[active],
                )
            for first, end, state in zip(
                positions.tolist(), ends.tolist(), states.tolist(), strict=True
            ):
                for start in range(first, end, _BYTES_PER_RUN):
                    chunk = slice(start, min(start + _BYTES_PER_RUN, end))
                    entries = self._follow_one(
                        self._make_room(state) if start > first else state, data[chunk]
                    )
                    state = int(record_outputs(chunk, entries)[-1])
        return count_deltas, last_tokens

    def _follow_all(self, states: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Advance many pieces by one byte each, using a vectorised table lookup."""
        entries = self._by_low_half.take(
            self._by_high_half.take(states << 4 | data >> 4) << 4 | data & 15
        )
        missing = np.flatnonzero(entries == 0)
        entries[missing] = list(
            map(self._transition, states[missing].tolist(), data[missing].tolist())
        )
        return entries

    def _follow_one(self, state: int, data: np.ndarray) -> np.ndarray:
        """Advance a single piece through ``data``, one byte at a time."""
        entries = []
        for byte in data.tolist():
            entries.append(self._transition(state, byte))
            state = entries[-1] >> _COUNT_BITS
        return np.array(entries)

    def _transition(self, state: int, byte: int) -> int:
        """Return the bit-packed next state and count delta. The table has one level per nibble to save memory."""
        row = self._by_high_half.item(state << 4 | byte >> 4)
        if not row:
            self._rows += 1
            row = self._by_high_half[state << 4 | byte >> 4] = self._rows
        entry = self._by_low_half.item(row << 4 | byte & 15)
        if not entry:
            entry = self._by_low_half[row << 4 | byte & 15] = self._compile(state, byte)
        return entry

    def _compile(self, state: int, byte: int) -> int:
        """Compile a transition by advancing every candidate. Exactly one of them completes a valid next token.

        A candidate is three integers: the last complete token, the trie node of the token prefix read since then, and
        the number of tokens before that prefix, relative to the encoding of all bytes so far.
        """
        fields = iter(self._guesses_of(state))
        candidates = array("i")
        last_token = _NO_TOKEN
        count_delta = 0
        for prev_token, prefix, relative_count in zip(
            fields, fields, fields, strict=True
        ):
            edge = prefix << 8 | byte
            if edge in self._longer:
                candidates.extend((prev_token, self._longer[edge], relative_count))
            if (
                last_token == _NO_TOKEN
                and (token := self._completed.get(edge)) is not None
            ):
                if prev_token == _NO_TOKEN or self._stay_apart(
                    prev_token, token, len(self._ranks)
                ):
                    last_token = token
                    count_delta = relative_count + 1
        for i in range(2, len(candidates), 3):
            candidates[i] -= count_delta
        candidates.extend((last_token, _ROOT, 0))
        return self._number(candidates) << _COUNT_BITS | count_delta + _COUNT_BIAS

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Check that no merge ranked below ``rank_limit`` spans two tokens, by undoing their merges latest first."""
        while self._ranks.get(left << 32 | right, rank_limit) >= rank_limit:
            if self._made_at[left] > self._made_at[right]:
                rank_limit = self._made_at[left]
                left = self._right[left]
            elif self._made_at[right] >= 0:
                rank_limit = self._made_at[right] + 1
                right = self._left[right]
            else:
                return True
        return False

    def _guesses_of(self, state: int) -> array:
        return self._guesses[self._guess_ends[state - 1] : self._guess_ends[state]]

    def _number(self, candidates: array) -> int:
        """Get or create the state id for ``candidates``. Flat arrays use a fifth of the memory of a dict of objects."""
        slot = zlib.crc32(candidates) % len(self._slots)
        while state := self._slots.item(slot):
            if self._guesses_of(state) == candidates:
                return state
            slot -= 1
        state = self._slots[slot] = len(self._guess_ends)
        self._guesses.extend(candidates)
        self._guess_ends.append(len(self._guesses))
        self._last_token[state] = candidates[-3]
        return state

    def _make_room(self, state: int) -> int:
        """Ensure capacity for one more run, resetting the table if needed, and return the current id of ``state``."""
        if (
            0 < len(self._guess_ends) <= self._max_states
            and self._rows <= 2 * self._max_states
        ):
            return state
        start_candidates = array("i", [_NO_TOKEN, _ROOT, 0])
        candidates = start_candidates if state == _START else self._guesses_of(state)
        capacity = self._max_states + 3 * _BYTES_PER_RUN
        self._guesses, self._guess_ends, self._rows = array("i"), array("i", [0]), 0
        self._slots, self._last_token = np.zeros(2 * capacity, np.int32), np.zeros(
            capacity, np.int32
        )
        self._by_high_half, self._by_low_half = np.zeros(
            16 * capacity, np.int32
        ), np.zeros(32 * capacity, np.int32)
        self._number(start_candidates)
        return self._number(candidates)
