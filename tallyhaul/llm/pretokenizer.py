r"""Vectorized, regex-free pre-tokenization for byte-level BPE.

Texts are split into pieces that match the standard split pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point has a character class, and each class defines a transition function of a small finite automaton.
Function composition is associative, so a prefix scan gives the state after every character in O(log n) array
operations. The previous, current and next states determine whether a character starts a new piece.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import IntEnum
from functools import cache
from itertools import product

import numpy as np

from tallyhaul.llm import characters
from tallyhaul.llm.ragged import RaggedArray


class _CharClass(IntEnum):
    SYMBOL = characters.SYMBOL
    LETTER = characters.LETTER
    NUMBER = characters.NUMBER
    WHITE_SPACE = characters.WHITE_SPACE
    SPACE, APOSTROPHE, S_T_M_D, R_V, E, L, TEXT_EDGE = range(4, 11)


class _State(IntEnum):
    """Automaton state after reading a character. An apostrophe that does not start a piece maps to ``SYMBOLS``."""

    TEXT_EDGE, LETTERS, NUMBERS, SYMBOLS, SPACE, WHITE_SPACE = range(6)
    APOSTROPHE, AWAITS_E, AWAITS_L, SHORT_CONTRACTION, LONG_CONTRACTION = range(6, 11)


_SPECIAL_CHARACTERS = {
    _CharClass.SPACE: b" ",
    _CharClass.APOSTROPHE: b"'",
    _CharClass.S_T_M_D: b"stmd",
    _CharClass.R_V: b"rv",
    _CharClass.E: b"e",
    _CharClass.L: b"l",
}
_CONTRACTION_TRANSITIONS = {
    (_State.APOSTROPHE, _CharClass.S_T_M_D): _State.SHORT_CONTRACTION,
    (_State.APOSTROPHE, _CharClass.R_V): _State.AWAITS_E,
    (_State.APOSTROPHE, _CharClass.L): _State.AWAITS_L,
    (_State.AWAITS_E, _CharClass.E): _State.LONG_CONTRACTION,
    (_State.AWAITS_L, _CharClass.L): _State.LONG_CONTRACTION,
}
_NON_WORD_TRANSITIONS = {
    _CharClass.SYMBOL: _State.SYMBOLS,
    _CharClass.NUMBER: _State.NUMBERS,
    _CharClass.WHITE_SPACE: _State.WHITE_SPACE,
    _CharClass.SPACE: _State.SPACE,
    _CharClass.APOSTROPHE: _State.APOSTROPHE,
    _CharClass.TEXT_EDGE: _State.TEXT_EDGE,
}
_WHITESPACE_STATES = (_State.SPACE, _State.WHITE_SPACE)
_WORD_STATES = (_State.LETTERS, _State.AWAITS_E, _State.AWAITS_L)
_SYMBOL_STATES = (_State.SYMBOLS, _State.APOSTROPHE)


def split_pieces(texts: RaggedArray) -> RaggedArray:
    """Split the UTF-8 bytes of ``texts`` into one row per piece. No piece spans two texts."""
    automaton = _build_automaton()
    char_offsets = characters.character_offsets(texts.values)
    classes = automaton.classes.take(characters.decode_code_points(texts.values))
    classes = np.insert(
        classes, np.searchsorted(char_offsets, texts.offsets), _CharClass.TEXT_EDGE
    )
    states = automaton.reached.take(automaton.scan(classes))
    is_start = automaton.opens.take(
        (states[:-2] * len(_State) + states[1:-1]) * len(_State) + states[2:]
    )
    return RaggedArray(
        texts.values,
        np.append(
            char_offsets[is_start[classes[1:-1] != _CharClass.TEXT_EDGE]],
            len(texts.values),
        ),
    )


def _step(state: _State, char_class: _CharClass) -> _State:
    if char_class is _CharClass.APOSTROPHE and (
        state in _SYMBOL_STATES or state is _State.SPACE
    ):
        return _State.SYMBOLS
    return _CONTRACTION_TRANSITIONS.get(
        (state, char_class), _NON_WORD_TRANSITIONS.get(char_class, _State.LETTERS)
    )


def _is_piece_start(prev_state: _State, state: _State, next_state: _State) -> bool:
    if state in _WHITESPACE_STATES:
        # The last character of a whitespace run starts a new piece when followed by non-whitespace.
        return prev_state not in _WHITESPACE_STATES or next_state not in (
            *_WHITESPACE_STATES,
            _State.TEXT_EDGE,
        )
    if (
        prev_state is _State.SPACE
        or state is _State.SHORT_CONTRACTION
        or _State.LONG_CONTRACTION in (state, next_state)
    ):
        return False
    return not any(
        prev_state in group and state in group
        for group in (_WORD_STATES, _SYMBOL_STATES, (_State.NUMBERS,))
    )


@dataclass(frozen=True)
class _Automaton:
    """Lookup tables over transition function ids. The lowest ids correspond to the character classes."""

    classes: np.ndarray
    compositions: np.ndarray
    reached: np.ndarray
    opens: np.ndarray

    def scan(self, transitions: np.ndarray) -> np.ndarray:
        """Compute an inclusive prefix scan: compose adjacent pairs, scan them recursively, then fill in the even indices."""
        if len(transitions) < 2:
            return transitions
        prefixes = transitions.copy()
        prefixes[1::2] = self.scan(self._compose(transitions[:-1:2], transitions[1::2]))
        prefixes[2::2] = self._compose(prefixes[1:-1:2], transitions[2::2])
        return prefixes

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self.compositions.take(first * np.uint16(len(self.reached)) + second)


@cache
def _build_automaton() -> _Automaton:
    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    steps = [
        tuple(_step(state, char_class) for state in _State) for char_class in _CharClass
    ]
    transitions = list(steps)
    for transition in transitions:
        transitions.extend(
            sorted(
                {compose(transition, step) for step in steps}.difference(transitions)
            )
        )
    transition_ids = {transition: index for index, transition in enumerate(transitions)}

    classes = characters.categories().copy()
    for special_class, code_points in _SPECIAL_CHARACTERS.items():
        classes[list(code_points)] = special_class
    return _Automaton(
        classes=classes,
        compositions=np.array(
            [transition_ids[compose(*pair)] for pair in product(transitions, repeat=2)],
            np.uint8,
        ),
        reached=np.array(
            [transition[_State.TEXT_EDGE] for transition in transitions], np.uint16
        ),
        opens=np.array(
            [_is_piece_start(*states) for states in product(_State, repeat=3)]
        ),
    )
