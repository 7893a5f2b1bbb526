"""Greedy relative Lempel-Ziv factorization against a reference indexed by a suffix automaton."""

from collections.abc import Iterator, Sequence


class SuffixAutomaton:
    """An index of word sequences in which every substring is a path from state 0 (Blumer et al., 1985).

    Adding and factorizing a sequence both take time linear in its length.
    """

    def __init__(self) -> None:
        self._edges: list[dict[int | None, int]] = [{}]
        self._suffix = [-1]
        self._depth = [0]
        self._last = 0

    def add(self, words: Sequence[int]) -> None:
        """Append a sequence, followed by a sentinel that prevents factors from spanning two sequences."""
        edges = self._edges
        suffix_links = self._suffix
        depth = self._depth
        last = self._last
        for word in (*words, None):
            state, last = last, len(edges)
            edges.append({})
            depth.append(depth[state] + 1)
            suffix_links.append(0)
            while state >= 0 and word not in edges[state]:
                edges[state][word] = last
                state = suffix_links[state]
            if state >= 0:
                target = edges[state][word]
                suffix_links[last] = (
                    target
                    if depth[target] == depth[state] + 1
                    else self._split(state, word)
                )
        self._last = last

    def _split(self, state: int, word: int | None) -> int:
        """Clone this edge's target state, redirect the shorter substrings to the clone, and return the clone."""
        edges, suffix_links = self._edges, self._suffix
        target, clone = edges[state][word], len(edges)
        edges.append(edges[target].copy())
        self._depth.append(self._depth[state] + 1)
        suffix_links.append(suffix_links[target])
        suffix_links[target] = clone
        while state >= 0 and edges[state].get(word) == target:
            edges[state][word] = clone
            state = suffix_links[state]
        return clone

    def factors(self, words: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Yield the start and end of each factor, a substring of ``words`` that also occurs in the reference.

        Each factor is extended greedily until the next word no longer matches. A standard parse would restart at
        that boundary, splitting any match that crosses it. Here the next factor extends backwards over the boundary
        as far as it still matches the reference, so every common substring is contained in a single factor.
        """
        edges, state, length = self._edges, 0, 0
        for position, word in enumerate(words):
            if length and word not in edges[state]:
                yield position - length, position
                while state and word not in edges[state]:
                    state = self._suffix[state]
                length = self._depth[state]
            if word in edges[state]:
                state, length = edges[state][word], length + 1
        if length:
            yield len(words) - length, len(words)
