"""A generalised suffix automaton that accepts every contiguous word sequence found in any of a set of items.

See Blumer et al., "Complete Inverted Files for Efficient Text Retrieval and Analysis" (1987).
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

ROOT = 0


class _AutomatonBuilder:
    """Builds the automaton word by word. Each state stores its longest substring's length, a suffix link and edges."""

    def __init__(self, items: Iterable[Sequence[int]]):
        self.length = [0]
        self.link = [-1]
        self.edges = [{}]
        for item in items:
            state = ROOT
            for word in item:
                state = (
                    self._follow(state, word)
                    if word in self.edges[state]
                    else self._extend(state, word)
                )

    def _new_state(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.edges.append(edges)
        return len(self.length) - 1

    def _extend(self, state: int, word: int) -> int:
        new_state = self._new_state(self.length[state] + 1, ROOT, {})
        while state >= 0 and word not in self.edges[state]:
            self.edges[state][word] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._follow(state, word)
        return new_state

    def _follow(self, state: int, word: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning the target if needed."""
        target = self.edges[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._new_state(
            self.length[state] + 1, self.link[target], dict(self.edges[target])
        )
        self.link[target] = clone
        while state >= 0 and self.edges[state].get(word) == target:
            self.edges[state][word] = clone
            state = self.link[state]
        return clone


class SuffixAutomaton:
    """Matches against items given as lists of word ids. Item ``i`` needs a match of at least ``min_lengths[i]`` words.

    The automaton is stored in flat arrays, using about 50 bytes per item word.
    """

    def __init__(self, items: Sequence[Sequence[int]], min_lengths: Sequence[int]):
        builder = _AutomatonBuilder(items)
        self.min_lengths = array("i", min_lengths)
        self._length = array("i", builder.length)
        self._link = array("i", builder.link)
        self._first_edge = array("i", accumulate(map(len, builder.edges), initial=0))
        self._edge_word = array(
            "i", (word for edges in builder.edges for word in sorted(edges))
        )
        self._edge_target = array(
            "i", (edges[word] for edges in builder.edges for word in sorted(edges))
        )

        items_by_state: dict[int, list[int]] = {}
        for item_index, item in enumerate(items):
            for state in set(
                self._window_states(builder, item, min_lengths[item_index])
            ):
                items_by_state.setdefault(state, []).append(item_index)
        states = range(len(builder.length))
        self._first_mark = array(
            "i",
            accumulate(
                (len(items_by_state.get(state, ())) for state in states), initial=0
            ),
        )
        self._marked_item = array(
            "i",
            (
                item_index
                for state in sorted(items_by_state)
                for item_index in items_by_state[state]
            ),
        )
        self._next_marked = array("i", [ROOT]) * len(states)
        for state in sorted(states[1:], key=builder.length.__getitem__):
            link = builder.link[state]
            self._next_marked[state] = (
                link if link in items_by_state else self._next_marked[link]
            )

    @staticmethod
    def _window_states(
        builder: _AutomatonBuilder, item: Sequence[int], window_size: int
    ) -> Iterator[int]:
        """Yield the state for each sliding window of exactly ``window_size`` words in the item."""
        state = ROOT
        for n_read, word in enumerate(item, 1):
            state = builder.edges[state][word]
            while builder.length[builder.link[state]] >= window_size:
                state = builder.link[state]
            if n_read >= window_size:
                yield state

    def stream(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word."""
        first_edge = self._first_edge
        edge_word = self._edge_word
        state, match_length = ROOT, 0
        for word in words:
            while True:
                stop = first_edge[state + 1]
                edge = bisect_left(edge_word, word, first_edge[state], stop)
                if edge < stop and edge_word[edge] == word:
                    state = self._edge_target[edge]
                    match_length = match_length + 1
                    break
                if state == ROOT:
                    break
                state = self._link[state]
                match_length = self._length[state]
            yield state, match_length

    def items_matched(self, state: int, match_length: int) -> Iterator[int]:
        """Yield the index of each item containing a suffix of the match that meets the item's minimum length."""
        while state != ROOT:
            for item_index in self._marked_item[
                self._first_mark[state] : self._first_mark[state + 1]
            ]:
                if self.min_lengths[item_index] <= match_length:
                    yield item_index
            state = self._next_marked[state]
