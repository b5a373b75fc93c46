"""A generalised suffix automaton over the words of benchmark items (Blumer et al., 1985)."""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

ROOT = 0


class SuffixAutomaton:
    """Matches any contiguous word sequence in the given items, using space linear in their size.

    Words are encoded as small integers. Each item has a window length, and the state of each of
    its windows is marked with that length, so a match can be traced back to its source items.
    """

    def __init__(
        self, items: Sequence[Sequence[int]], window_lengths: Sequence[int]
    ) -> None:
        self._length = array("i", [0])
        self._link = array("i", [-1])
        transitions: list[dict[int, int]] = [{}]
        for item in items:
            last = ROOT
            for word in item:
                last = self._extend(transitions, last, word)
        # Flat arrays take a tenth of the memory of the dictionaries.
        self._first_move = array("i", accumulate(map(len, transitions), initial=0))
        self._words = array(
            "i", (word for edges in transitions for word in sorted(edges))
        )
        self._targets = array(
            "i", (edges[word] for edges in transitions for word in sorted(edges))
        )
        self._mark_windows(items, window_lengths)

    def stream(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word."""
        offsets, labels = self._first_move, self._words
        state = match_length = 0
        for word in words:
            while True:
                end = offsets[state + 1]
                edge = bisect_left(labels, word, offsets[state], end)
                if edge < end and labels[edge] == word:
                    state = self._targets[edge]
                    match_length = match_length + 1
                    break
                if state == ROOT:
                    break
                state = self._link[state]
                match_length = self._length[state]
            yield state, match_length

    def windows_at(self, state: int, match_length: int) -> Iterator[tuple[int, int]]:
        """Yield the ID and length of each window that is a suffix of the given match."""
        window_id = self._nearest_mark[state]
        while window_id >= 0:
            if self._mark_length[window_id] <= match_length:
                yield window_id, self._mark_length[window_id]
            window_id = self._next_mark[window_id]

    def items_with(self, window_id: int) -> Sequence[int]:
        """Return the indices of the items that contain the given window."""
        return self._items[
            self._first_item[window_id] : self._first_item[window_id + 1]
        ]

    def _add_state(
        self, transitions: list[dict], length: int, link: int, edges: dict
    ) -> int:
        self._length.append(length)
        self._link.append(link)
        transitions.append(edges)
        return len(transitions) - 1

    def _extend(self, transitions: list[dict], last: int, word: int) -> int:
        if word in transitions[last]:
            return self._exact_target(transitions, last, word)
        new_state = self._add_state(transitions, self._length[last] + 1, ROOT, {})
        while last >= 0 and word not in transitions[last]:
            transitions[last][word] = new_state
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._exact_target(transitions, last, word)
        return new_state

    def _exact_target(self, transitions: list[dict], state: int, word: int) -> int:
        """Return a transition's target state, cloning it if it also represents longer sequences."""
        target = transitions[state][word]
        length = self._length[state] + 1
        if self._length[target] == length:
            return target
        clone = self._add_state(
            transitions, length, self._link[target], dict(transitions[target])
        )
        self._link[target] = clone
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = self._link[state]
        return clone

    def _mark_windows(
        self, items: Sequence[Sequence[int]], window_lengths: Sequence[int]
    ) -> None:
        items_by_window = defaultdict(set)
        for item_idx, (item, window_length) in enumerate(zip(items, window_lengths)):
            state = ROOT
            for prefix_length, word in enumerate(item, start=1):
                edge_bounds = self._first_move[state], self._first_move[state + 1]
                state = self._targets[bisect_left(self._words, word, *edge_bounds)]
                while self._length[self._link[state]] >= window_length:
                    state = self._link[state]
                if prefix_length >= window_length:
                    items_by_window[state, window_length].add(item_idx)
        self._mark_length = array(
            "i", (window_length for _, window_length in items_by_window)
        )
        self._first_item = array(
            "i", accumulate(map(len, items_by_window.values()), initial=0)
        )
        self._items = array(
            "i",
            (item_idx for indices in items_by_window.values() for item_idx in indices),
        )
        self._chain_marks([state for state, _ in items_by_window])

    def _chain_marks(self, marked_states: Sequence[int]) -> None:
        """Chain windows along the suffix links so that lookups skip unmarked states."""
        windows_by_state = defaultdict(list)
        for window_id, state in enumerate(marked_states):
            windows_by_state[state].append(window_id)
        self._nearest_mark = array("i", [-1]) * len(self._length)
        self._next_mark = array("i", [-1]) * len(marked_states)
        for state in sorted(range(1, len(self._length)), key=self._length.__getitem__):
            nearest = self._nearest_mark[self._link[state]]
            for window_id in windows_by_state.get(state, ()):
                self._next_mark[window_id], nearest = nearest, window_id
            self._nearest_mark[state] = nearest
