"""Suffix automaton over sequences of words, to find which passages of a text occur in a reference."""

from __future__ import annotations

import numpy as np


class SuffixAutomaton:
    """All substrings of the sequences added, each with the least owner that holds it."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.owner = [-1], [0], [np.iinfo(np.int64).max]

    def _state(self, length: int, moves: dict[int, int], link: int, owner: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        self.owner.append(owner)
        return len(self.next) - 1

    def _split(self, p: int, word: int, q: int) -> int:
        """The state for p's longest string followed by ``word``, taken out of q where q is longer."""
        if self.length[q] == self.length[p] + 1:
            return q
        clone = self._state(self.length[p] + 1, dict(self.next[q]), self.link[q], self.owner[q])
        self.link[q] = clone
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = clone
            p = self.link[p]
        return clone

    def add(self, words: list[int], owner: int) -> None:
        last = 0
        for word in words:
            p, known = last, self.next[last].get(word)
            if known is not None:
                last = self._split(p, word, known)
            else:
                last = self._state(self.length[p] + 1, {}, 0, owner)
                while p >= 0 and word not in self.next[p]:
                    self.next[p][word] = last
                    p = self.link[p]
                if p >= 0:
                    self.link[last] = self._split(p, word, self.next[p][word])
            self.owner[last] = min(self.owner[last], owner)

    def finish(self) -> None:
        """Pass each state's least owner on to its suffixes; call once, after the last :meth:`add`."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            link = self.link[state]
            self.owner[link] = min(self.owner[link], self.owner[state])

    def windows_before(self, words: list[int], size: int, owner: int) -> list[bool]:
        """For each window of ``size`` words, whether an owner below ``owner`` holds it.

        Follows the longest match that ends at each word, kept to ``size`` words.
        """
        moves, link, length, owners = self.next, self.link, self.length, self.owner
        state = matched = 0
        out = []
        for word in words:
            while state and word not in moves[state]:
                state = link[state]
                matched = length[state]
            state = moves[state].get(word, 0)
            matched = matched + 1 if state else 0
            if matched >= size:
                while length[link[state]] >= size:
                    state = link[state]
                matched = size
            out.append(matched >= size and owners[state] < owner)
        return out[size - 1:]
