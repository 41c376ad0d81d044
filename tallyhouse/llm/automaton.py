"""A generalized suffix automaton that recognizes every n-gram of multiple word sequences."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

ROOT = 0

# A word n-gram, identified by (state, length).
Window = tuple[int, int]


class SuffixAutomaton:
    """Match a word stream against windows of `window_sizes[i]` consecutive words from item i.

    Each state represents the substrings that share the same end positions. These are the suffixes
    of its longest substring, with lengths from `longest[link[state]] + 1` to `longest[state]`.
    """

    def __init__(self, items: Sequence[Sequence[int]], window_sizes: Sequence[int]):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        for words in items:
            state = ROOT
            for word in words:
                state = self._extend(state, word)

        self.items_of: dict[Window, list[int]] = defaultdict(list)
        for item_index, (words, window_size) in enumerate(
            zip(items, window_sizes, strict=True)
        ):
            for state in set(self._window_states(words, window_size)):
                self.items_of[state, window_size].append(item_index)
        # Windows that are suffixes of a state's longest substring, including via suffix links.
        self.windows: list[tuple[Window, ...]] = [()] * len(self.link)
        for window in self.items_of:
            self.windows[window[0]] += (window,)
        for state in sorted(range(1, len(self.link)), key=self.longest.__getitem__):
            self.windows[state] += self.windows[self.link[state]]

    def matches(self, words: Iterable[int]) -> Iterator[tuple[int, Window]]:
        """Yield (exclusive end offset, window) for every window occurrence in `words`."""
        transitions = self.moves
        suffix_links = self.link
        max_lengths = self.longest
        windows = self.windows
        state, match_length = ROOT, 0
        for end_offset, word in enumerate(words, start=1):
            while state != ROOT and word not in transitions[state]:
                state = suffix_links[state]
                match_length = max_lengths[state]
            if word in transitions[state]:
                state = transitions[state][word]
                match_length = match_length + 1
                for window in windows[state]:
                    if window[1] <= match_length:
                        yield end_offset, window

    def _window_states(self, words: Sequence[int], window_size: int) -> Iterator[int]:
        state = ROOT
        for end_offset, word in enumerate(words, start=1):
            state = self.moves[state][word]
            while self.longest[self.link[state]] >= window_size:
                state = self.link[state]
            if end_offset >= window_size:
                yield state

    def _extend(self, last_state: int, word: int) -> int:
        """Get or create the state for the longest substring of `last_state` followed by `word`."""
        if word in self.moves[last_state]:
            return self._successor(last_state, word)
        new_state = self._add_state(self.longest[last_state] + 1, ROOT, {})
        state = last_state
        while state >= ROOT and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.link[state]
        if state >= ROOT:
            self.link[new_state] = self._successor(state, word)
        return new_state

    def _successor(self, state: int, word: int) -> int:
        """Return the transition's target, cloning it if it also represents longer substrings."""
        target = self.moves[state][word]
        length = self.longest[state] + 1
        if self.longest[target] == length:
            return target
        clone = self._add_state(length, self.link[target], dict(self.moves[target]))
        self.link[target] = clone
        while state >= ROOT and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone

    def _add_state(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.longest.append(max_length)
        self.link.append(suffix_link)
        self.moves.append(transitions)
        return len(self.link) - 1
