"""A generalised suffix automaton over the words of benchmark items, for finding their windows in a word stream.

The construction follows Blumer et al., "Complete Inverted Files for Efficient Text Retrieval and Analysis" (1987).
It has at most two states per input word.
"""

from collections.abc import Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Recognises every word n-gram of every item. A window is `window` consecutive words, or a whole shorter item."""

    def __init__(self, items: Sequence[Sequence[int]], window: int):
        self._arcs: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        for item in items:
            state = _ROOT
            for word in item:
                state = self._extend(state, word)
        self.shortest_window = min([window, *(len(item) for item in items if item)])
        self._windows = self._mark_windows(items, window)

    def matches(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """For each word, yield the state and the length of the longest match with any item that ends at that word."""
        arcs = self._arcs
        link = self._link
        longest = self._longest
        state, length = _ROOT, 0
        for word in words:
            while state != _ROOT and word not in arcs[state]:
                state = link[state]
                length = longest[state]
            if word in arcs[state]:
                state, length = arcs[state][word], length + 1
            yield state, length

    def windows(self, words: Iterable[int]) -> Iterator[tuple[int, int, int, set[int]]]:
        """Yield (start, end, length of the longest match ending there, item indices) for each window occurrence."""
        for end, (state, match_length) in enumerate(self.matches(words), 1):
            for size, items in self._windows[state]:
                if size <= match_length:
                    yield end - size, end, match_length, items

    def _add_state(self, longest: int, link: int, arcs: dict[int, int]) -> int:
        self._longest.append(longest)
        self._link.append(link)
        self._arcs.append(arcs)
        return len(self._arcs) - 1

    def _extend(self, last: int, word: int) -> int:
        if word in self._arcs[last]:
            return self._solid_target(last, word)
        new_state = self._add_state(self._longest[last] + 1, _ROOT, {})
        state = last
        while state >= 0 and word not in self._arcs[state]:
            self._arcs[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._solid_target(state, word)
        return new_state

    def _solid_target(self, state: int, word: int) -> int:
        """Return the state whose longest n-gram is that of `state` plus `word`, cloning a longer state if needed."""
        target = self._arcs[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            self._longest[state] + 1, self._link[target], dict(self._arcs[target])
        )
        self._link[target] = clone
        while state >= 0 and self._arcs[state].get(word) == target:
            self._arcs[state][word] = clone
            state = self._link[state]
        return clone

    def _mark_windows(
        self, items: Sequence[Sequence[int]], window: int
    ) -> list[tuple[tuple[int, set[int]], ...]]:
        """For each state, return the sizes and item indices of the windows that can be suffixes of its n-grams."""
        states_by_length = sorted(
            range(1, len(self._arcs)), key=self._longest.__getitem__
        )
        window_state = list(range(len(self._arcs)))
        for state in states_by_length:
            if self._longest[self._link[state]] >= window:
                window_state[state] = window_state[self._link[state]]
        direct_windows: dict[int, dict[int, set[int]]] = {}
        for item_idx, item in enumerate(items):
            size = min(window, len(item))
            for state, length in self.matches(item):
                if length >= size:
                    direct_windows.setdefault(window_state[state], {}).setdefault(
                        size, set()
                    ).add(item_idx)
        windows: list[tuple] = [()] * len(self._arcs)
        for state in states_by_length:
            windows[state] = windows[self._link[state]] + tuple(
                direct_windows.get(state, {}).items()
            )
        return windows
