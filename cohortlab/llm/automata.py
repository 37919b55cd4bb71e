"""Probabilistic automata learned from example strings by state merging.

The examples form a prefix tree with counts. Going through it from the root,
a state whose continuations are statistically like those of a settled state is
merged into it, and otherwise settles itself.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from math import log, sqrt

# How surely two frequencies must differ to keep states apart.
DOUBT = 0.05
SYMBOLS = 67


class FormatAutomaton:
    """The automaton of one format; `score` says how likely a string of the format looks like this."""

    def __init__(self, examples: Iterable[str]):
        self.next: list[dict[str, int]] = [{}]
        self.count: list[dict[str, int]] = [{}]
        self.stops, self.visits = [0], [0]
        for example in examples:
            state = 0
            self.visits[0] += 1
            for symbol in example:
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    self.count.append({})
                    self.stops.append(0)
                    self.visits.append(0)
                self.count[state][symbol] = self.count[state].get(symbol, 0) + 1
                state = self.next[state][symbol]
                self.visits[state] += 1
            self.stops[state] += 1
        self._merge_states()

    def _differs(self, n: int, of: int, m: int, out_of: int) -> bool:
        bound = sqrt(0.5 * log(2 / DOUBT)) * (1 / sqrt(of) + 1 / sqrt(out_of))
        return abs(n / of - m / out_of) > bound

    def _alike(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            of, out_of = self.visits[a], self.visits[b]
            if not of or not out_of:
                continue
            if self._differs(self.stops[a], of, self.stops[b], out_of):
                return False
            for symbol in self.count[a].keys() | self.count[b].keys():
                if self._differs(self.count[a].get(symbol, 0), of, self.count[b].get(symbol, 0), out_of):
                    return False
            pairs += [(self.next[a][s], self.next[b][s]) for s in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a part of the tree to a settled state and what follows it."""
        pairs = [(into, tree)]
        while pairs:
            a, b = pairs.pop()
            self.visits[a] += self.visits[b]
            self.stops[a] += self.stops[b]
            for symbol, n in self.count[b].items():
                self.count[a][symbol] = self.count[a].get(symbol, 0) + n
                if symbol in self.next[a]:
                    pairs.append((self.next[a][symbol], self.next[b][symbol]))
                else:
                    self.next[a][symbol] = self.next[b][symbol]

    def _merge_states(self) -> None:
        settled, seen = [0], {0}
        open_states = deque((0, s) for s in sorted(self.next[0]))
        while open_states:
            parent, symbol = open_states.popleft()
            state = self.next[parent][symbol]
            if state in seen:
                continue
            same = next((s for s in settled if self._alike(s, state)), None)
            if same is None:
                settled.append(state)
                seen.add(state)
                open_states.extend((state, s) for s in sorted(self.next[state]))
                continue
            self.next[parent][symbol] = same
            self._fold(same, state)
            open_states.extend((s, x) for s in settled for x in sorted(self.next[s]) if self.next[s][x] not in seen)
        number = {s: i for i, s in enumerate(settled)}
        rules, ends = [], []
        for s in settled:
            total = self.visits[s] + 1.0
            rules.append({x: (log((n + 1 / SYMBOLS) / total), number[self.next[s][x]]) for x, n in self.count[s].items()})
            ends.append(log((self.stops[s] + 1 / SYMBOLS) / total))
        unseen = [log(1 / SYMBOLS / (self.visits[s] + 1.0)) for s in settled]
        self.__dict__ = {"rules": rules, "ends": ends, "unseen": unseen}

    def score(self, text: str) -> float:
        """Mean log-likelihood of the string's characters; a character never seen in a state starts anew."""
        state, total = 0, 0.0
        for symbol in text:
            step = self.rules[state].get(symbol)
            gain, state = step or (self.unseen[state], 0)
            total += gain
        return (total + self.ends[state]) / (len(text) + 1)
