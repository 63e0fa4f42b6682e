"""A finite-state transducer that reads one piece of text letter by letter and emits token counts.

Byte-pair encoding has a local test: a row of tokens is the encoding of its letters exactly if
each two neighbours are the encoding of theirs. So the last token of a prefix follows from the
letters that may still belong to a longer token and from the tokens that end in front of them.
These make a state. There are finitely many; each state and transition is compiled when a text
first reaches it.
"""

from __future__ import annotations

from typing import NamedTuple

from tokenizers.models import BPE

#: With so many compiled states, all are dropped and compilation starts anew.
KEPT_STATES = 300_000


class End(NamedTuple):
    """The token that ends at some place, empty at the start of the piece, and the tokens after it."""

    token: str
    since: int


class State:
    """`open` are the last letters that may begin a longer token; `ends` holds what ends in front of
    each of them and behind the last, None where no token can begin. `moves` are the transitions
    by letter: the next state, and by how much the count of tokens changes."""

    __slots__ = ("ends", "moves", "open")

    def __init__(self, open_letters: str, ends: tuple[End | None, ...]) -> None:
        self.open, self.ends = open_letters, ends
        self.moves: dict[str, tuple[State, int]] = {}


class TokenTransducer:
    """Counts the tokens of pieces written in the letters of `vocabulary`, as `model` splits them.

    Each single letter must be a token, as with byte-level tokenizers.
    """

    def __init__(self, model: BPE, vocabulary: set[str]) -> None:
        self._model, self._vocabulary = model, vocabulary
        self._beginnings = {token[:n] for token in vocabulary for n in range(len(token))}
        self._restart()

    def _restart(self) -> None:
        self._start = State("", (End("", 0),))
        self._states = {("", self._start.ends): self._start}

    def _is_encoding(self, *tokens: str) -> bool:
        return [t.value for t in self._model.tokenize("".join(tokens))] == [t for t in tokens if t]

    def _compile(self, state: State, letter: str) -> tuple[State, int]:
        """The transition of `state` by `letter`."""
        letters = state.open + letter
        begun = ((end, letters[i:]) for i, end in enumerate(state.ends) if end is not None)
        before, token = next((end, t) for end, t in begun if t in self._vocabulary and self._is_encoding(end.token, t))
        change = 1 - before.since
        ends = [
            End(end.token, end.since + change) if end is not None and letters[i:] in self._beginnings else None
            for i, end in enumerate(state.ends)
        ]
        ends.append(End(token, 0))
        first = next(i for i, end in enumerate(ends) if end is not None)
        key = (letters[first:], tuple(ends[first:]))
        if key not in self._states:
            self._states[key] = State(*key)
        state.moves[letter] = self._states[key], change
        return state.moves[letter]

    def count(self, piece: str) -> int:
        """The number of tokens of a whole piece."""
        if len(self._states) > KEPT_STATES:
            self._restart()
        state, tokens = self._start, 0
        for letter in piece:
            state, change = state.moves.get(letter) or self._compile(state, letter)
            tokens += change
        return tokens
