"""Backtracking byte-pair encoder that tokenizes words without replaying their merges.

Two tokens are *compatible* if encoding their concatenation yields the same two tokens. Each word
has exactly one segmentation in which all adjacent tokens are compatible, and that is its encoding.
The search tries the longest token first and backtracks to shorter ones. Every prefix of the word
also has a unique segmentation, so dead-end positions are never revisited and the running time is
linear in the word length.

Words are sequences of symbols, and every symbol is itself a token.
"""

from collections.abc import Callable
from math import inf

import numpy as np

# Token ids, symbols and automaton states all fit in this many bits.
TOKEN_ID_BITS = 21

_NONE, _DEAD_END = -1, -2
_STRIP_SYMBOLS = 256
_TABLE_BITS = 20
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# Below this many unfinished words, a vectorized step is slower than one scalar step per word.
_MIN_LOCKSTEP_SIZE = 48


class LazyLookupTable:
    """Fixed-size, direct-mapped cache for a function of two integers."""

    def __init__(self):
        self._entries = np.full(1 << _TABLE_BITS, _NONE)

    def look_up(
        self, first: np.ndarray, second: np.ndarray, compute: Callable[[int, int], int]
    ) -> np.ndarray:
        """Return the result for each argument pair, calling ``compute`` on cache misses.

        Each entry packs both arguments and the result. A hash collision evicts the older entry.
        """
        keys = first.astype(np.int64) << TOKEN_ID_BITS | second
        slots = (keys.view(np.uint64) * _GOLDEN_RATIO >> 64 - _TABLE_BITS).view(
            np.int64
        )
        entries = self._entries[slots]
        if len(misses := np.flatnonzero(entries >> TOKEN_ID_BITS != keys)):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            results = map(
                compute, *(arg.tolist() for arg in divmod(new_keys, 1 << TOKEN_ID_BITS))
            )
            entries[misses] = (
                new_keys << TOKEN_ID_BITS | np.fromiter(results, np.int64)
            )[inverse]
            self._entries[slots[misses]] = entries[misses]
        return entries & (1 << TOKEN_ID_BITS) - 1


class LongestMatchAutomaton:
    """Aho-Corasick automaton over the reversed tokens, with one state per token suffix.

    When run right to left, its state at each position identifies the longest token starting there.
    """

    def __init__(self, token_ids: dict[str, int]):
        self._tokens = token_ids
        self._depth = max(map(len, token_ids))
        self._endings = [
            "",
            *{token[start:] for token in token_ids for start in range(len(token))},
        ]
        self._states = {suffix: state for state, suffix in enumerate(self._endings)}
        self._matches = np.full(len(self._endings), _NONE, np.int32)
        self._transitions = LazyLookupTable()

    def at_every_position(
        self, symbols: np.ndarray, word_ends: np.ndarray
    ) -> np.ndarray:
        """Return the id of the longest token starting at each position.

        The scan is vectorized across input chunks that overlap by the maximum token length.
        """
        size = (len(symbols) // _STRIP_SYMBOLS + 1) * _STRIP_SYMBOLS
        symbols = np.pad(symbols, (0, size + self._depth - len(symbols)))
        word_continues = np.ones(len(symbols), bool)
        word_continues[word_ends - 1] = False
        matches, state = np.empty(size, np.int32), 0
        for offset in reversed(range(_STRIP_SYMBOLS + self._depth)):
            column = slice(offset, offset + size, _STRIP_SYMBOLS)
            state = state * word_continues[column]
            state = self._transitions.look_up(state, symbols[column], self._step)
            if offset < _STRIP_SYMBOLS:
                matches[column] = self._matches[state]
        return matches

    def _step(self, state: int, symbol: int) -> int:
        """Return the next state, following failure transitions, and record its longest match."""
        next_state = _longest_prefix(chr(symbol) + self._endings[state], self._states)
        self._matches[next_state] = _longest_prefix(
            self._endings[next_state], self._tokens
        )
        return next_state


class TokenCompatibility:
    """Checks whether two tokens can be adjacent in a valid encoding."""

    def __init__(self, merges: dict[int, tuple[int, int]]):
        self._parts = merges
        self._merged = {pair: token for token, pair in merges.items()}
        self._table = LazyLookupTable()

    def are_compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._table.look_up(left, right, self.is_compatible)

    def is_compatible(self, left: int, right: int, before: float = inf) -> bool:
        """Check that no merge would cross the token boundary by undoing merges, latest first."""
        pair_to_token, merges = self._merged, self._parts
        while pair_to_token.get((left, right), inf) >= before:
            if left > right and left in merges:
                before, left = left, merges[left][1]
            elif right in merges:
                # Ties go to the leftmost merge, which here is the one crossing the boundary.
                before, right = right + 1, merges[right][0]
            else:
                return True
        return False


class BacktrackingEncoder:
    """Byte-pair encoder that uses longest-match search with backtracking.

    ``vocabulary`` lists the tokens by id: single symbols first, then one token per merge, in merge
    order. ``merges`` maps each merged token to the pair of tokens it was built from.
    """

    def __init__(self, vocabulary: list[str], merges: dict[int, tuple[int, int]]):
        self._pairs = TokenCompatibility(merges)
        # A token is unreachable if its own text does not encode to that token.
        reachable = set(range(len(vocabulary))) - merges.keys()
        for token, pair in merges.items():
            if reachable.issuperset(pair) and self._pairs.is_compatible(
                *pair, before=token
            ):
                reachable.add(token)
        token_ids = {vocabulary[token]: token for token in reachable}
        self._automaton = LongestMatchAutomaton(token_ids)
        self._sizes = np.array([len(text) for text in vocabulary])
        self._next_shorter = np.array(
            [_longest_prefix(text[:-1], token_ids) for text in vocabulary]
        )

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated, non-empty words and return the token ids and per-word offsets.

        Each step is vectorized across words. ``path`` stores each token on a word's current search
        path at the position of the token's last symbol, and also marks dead ends.
        """
        longest = self._automaton.at_every_position(symbols, offsets[1:])
        path = np.full(len(symbols), _NONE, np.int32)
        start, stop = offsets[:-1], offsets[1:]
        pos, token = start, longest[start]
        while len(start) >= _MIN_LOCKSTEP_SIZE:
            end = pos + self._sizes[token]
            previous = path[pos - 1]
            is_valid = path[end - 1] != _DEAD_END
            mid_word = np.flatnonzero(is_valid & (pos > start))
            is_valid[mid_word] = self._pairs.are_compatible(
                previous[mid_word], token[mid_word]
            )
            path[end[is_valid] - 1] = token[is_valid]
            pos = np.where(is_valid, end, pos)
            token = np.where(is_valid, longest[end], self._next_shorter[token])

            exhausted = np.flatnonzero(~is_valid & (token == _NONE))
            path[pos[exhausted] - 1] = _DEAD_END
            token[exhausted] = previous[exhausted]
            pos[exhausted] -= self._sizes[previous[exhausted]]
            active = np.flatnonzero(pos < stop)
            start = start[active]
            stop = stop[active]
            pos = pos[active]
            token = token[active]
        for word_state in zip(
            start.tolist(), stop.tolist(), pos.tolist(), token.tolist()
        ):
            self._finish_word(longest.data, path.data, *word_state)
        token_ends = np.flatnonzero(path >= 0)
        return path[token_ends], np.searchsorted(token_ends, offsets)

    def _finish_word(
        self,
        longest: memoryview,
        path: memoryview,
        start: int,
        stop: int,
        pos: int,
        token: int,
    ) -> None:
        sizes = self._sizes.data
        next_shorter = self._next_shorter.data
        is_compatible = self._pairs.is_compatible
        while pos < stop:
            end = pos + sizes[token]
            if path[end - 1] != _DEAD_END and (
                pos == start or is_compatible(path[pos - 1], token)
            ):
                path[end - 1] = token
                pos, token = end, longest[end]
            elif (token := next_shorter[token]) == _NONE:
                token, path[pos - 1] = path[pos - 1], _DEAD_END
                pos -= sizes[token]


def _longest_prefix(text: str, ids: dict[str, int]) -> int:
    while text and text not in ids:
        text = text[:-1]
    return ids.get(text, _NONE)
