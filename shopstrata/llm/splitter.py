"""The split pattern of byte-level BPE as a deterministic transducer, run by a parallel prefix scan.

The pattern cuts text into pieces that no token crosses: a contraction such as ``'ll``; a run of letters, of numbers or
of other marks, with one optional space before it; or a run of white space. What a chunk of text does to the
transducer is a map from entry state to exit state. These maps compose, so the state at every byte follows from a
logarithmic number of array operations (Ladner and Fischer, "Parallel prefix computation", 1980).
"""

from enum import IntEnum

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

# Sentinel bytes that never occur in UTF-8. Each forms its own piece and terminates the preceding text.
SPECIAL_BYTE, END_BYTE = b"\xfe", b"\xff"

# Suffixes that the pattern accepts after an apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

State = IntEnum(
    "State",
    "BETWEEN LETTERS NUMBERS MARKS BLANKS AFTER_SPACE ONE_MORE TWO_MORE",
    start=0,
)

# The alphabet encodes the pattern's lookahead: there are dedicated symbols for the last whitespace character before
# non-whitespace, and for an apostrophe that starts a one- or two-letter contraction.
Symbol = IntEnum(
    "Symbol",
    "LETTER NUMBER MARK BLANK LAST_SPACE LAST_BLANK SHORT LONG CONTINUATION STOP",
    start=0,
)

_UNSEEN = 255
_RUNS = {Symbol.LETTER: State.LETTERS, Symbol.NUMBER: State.NUMBERS}


def transition(state: State, symbol: Symbol) -> tuple[State, bool]:
    """Return the next state and whether the symbol starts a new piece."""
    if symbol == Symbol.CONTINUATION:
        return state, False
    if symbol in (Symbol.STOP, Symbol.LAST_BLANK):
        return State.BETWEEN, True
    if symbol == Symbol.LAST_SPACE:
        return State.AFTER_SPACE, True
    if symbol == Symbol.BLANK:
        return State.BLANKS, state != State.BLANKS
    if state in (State.ONE_MORE, State.TWO_MORE):
        return State.BETWEEN if state == State.ONE_MORE else State.ONE_MORE, False
    run_state = _RUNS.get(symbol, State.MARKS)
    if state in (run_state, State.AFTER_SPACE):
        return run_state, False
    return {Symbol.SHORT: State.ONE_MORE, Symbol.LONG: State.TWO_MORE}.get(
        symbol, run_state
    ), True


class PreTokenizer:
    """Finds piece boundaries. Every reachable transition map is indexed, so composing two is a table lookup."""

    def __init__(self) -> None:
        def compose(first: tuple, second: tuple) -> tuple:
            return tuple(second[state] for state in first)

        # The transition map of a one-byte chunk is indexed by its symbol's value.
        state_maps = [
            tuple(transition(state, symbol)[0] for state in State) for symbol in Symbol
        ]
        for state_map in state_maps:
            state_maps.extend(
                sorted(
                    {
                        compose(state_map, symbol_map)
                        for symbol_map in state_maps[: len(Symbol)]
                    }
                    - set(state_maps)
                )
            )
        self._exit = _build_lookup_table(state_maps)
        self._composed = _build_lookup_table(
            [
                [state_maps.index(compose(first, second)) for second in state_maps]
                for first in state_maps
            ]
        )
        self._opens = _build_lookup_table(
            [[transition(state, symbol)[1] for state in State] for symbol in Symbol]
        )
        self._by_code_point = np.full(0x110000, _UNSEEN, np.uint8)
        self._by_byte = bytes(
            (
                _classify_character(chr(byte))
                if byte < 0x80
                else Symbol.STOP if byte >= SPECIAL_BYTE[0] else Symbol.CONTINUATION
            )
            for byte in range(256)
        )

    def piece_starts(self, text: bytes) -> np.ndarray:
        """Return the starting byte offset of each piece in UTF-8 text."""
        symbols = self._symbols(text)
        return np.flatnonzero(
            _look_up(self._opens, symbols, self._entry_states(symbols)).view(bool)
        )

    def _entry_states(self, chunks: np.ndarray) -> np.ndarray:
        """Compute entry states by recursively scanning adjacent chunk pairs, then deriving each second chunk's state."""
        states = np.full(len(chunks), State.BETWEEN, np.uint8)
        if len(chunks) > 1:
            first, second = chunks[:-1:2], chunks[1::2]
            pairs = np.append(
                _look_up(self._composed, first, second), chunks[2 * len(second) :]
            )
            states[::2] = self._entry_states(pairs)
            states[1::2] = _look_up(self._exit, first, states[:-1:2])
        return states

    def _symbols(self, text: bytes) -> np.ndarray:
        padded = text + END_BYTE * 3
        data = np.frombuffer(padded, np.uint8)
        symbols = np.frombuffer(padded.translate(self._by_byte), np.uint8).copy()

        multibyte_offsets = np.flatnonzero((data >= 0x80) & (data < SPECIAL_BYTE[0]))
        code_points = np.frombuffer(
            data[multibyte_offsets].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        for code_point in np.unique(
            code_points[self._by_code_point[code_points] == _UNSEEN]
        ):
            self._by_code_point[code_point] = _classify_character(chr(code_point))
        symbols[multibyte_offsets[data[multibyte_offsets] >= 0xC0]] = (
            self._by_code_point[code_points]
        )

        whitespace_offsets = np.flatnonzero(symbols == np.uint8(Symbol.BLANK))
        lead_bytes = data[whitespace_offsets]
        next_symbols = symbols[
            whitespace_offsets + 1 + (lead_bytes >= 0xC0) + (lead_bytes >= 0xE0)
        ]
        run_ends = whitespace_offsets[next_symbols < np.uint8(Symbol.BLANK)]
        symbols[run_ends] = np.where(
            data[run_ends] == ord(" "),
            np.uint8(Symbol.LAST_SPACE),
            np.uint8(Symbol.LAST_BLANK),
        )

        apostrophe_offsets = np.flatnonzero(data == ord("'"))
        for suffix in CONTRACTIONS:
            matches = np.all(
                [
                    data[apostrophe_offsets + 1 + i] == byte
                    for i, byte in enumerate(suffix)
                ],
                axis=0,
            )
            symbols[apostrophe_offsets[matches]] = (
                Symbol.SHORT if len(suffix) == 1 else Symbol.LONG
            )
        return symbols[: len(text)]


def _classify_character(character: str) -> Symbol:
    """Classify a character with the tokenizers library, since its Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    samples = {"a": Symbol.LETTER, "1": Symbol.NUMBER, "!": Symbol.MARK}
    return next(
        (
            symbol
            for sample, symbol in samples.items()
            if len(pre_tokenize(sample + character)) == 1
        ),
        Symbol.BLANK,
    )


def _build_lookup_table(rows: list) -> np.ndarray:
    return np.pad(np.array(rows, np.uint8), [(0, 0), (0, 256 - len(rows[0]))])


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take(rows.astype(np.uint16) << 8 | columns)
