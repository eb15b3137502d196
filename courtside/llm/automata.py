"""Probabilistic automata learned from example strings by state merging."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from math import log, sqrt

END = ""
SMOOTHING = 0.1


class FormatAutomaton:
    """A deterministic automaton that gives each string a probability.

    It starts as the prefix tree of the examples. Going breadth first, each state is merged into the
    first settled state that behaves alike: the shares of every next symbol, and those of all states
    that follow, may differ by no more than chance (Hoeffding bound at `alpha`). What can't be
    merged is settled as a new state.
    """

    def __init__(self, examples: Iterable[str], symbols: int, alpha: float = 0.01):
        self.symbols = symbols + 1
        self.bound = sqrt(0.5 * log(2 / alpha))
        self.counts: list[dict[str, int]] = [{}]
        self.next: list[dict[str, int]] = [{}]
        for example in examples:
            state = 0
            for symbol in example:
                self.counts[state][symbol] = self.counts[state].get(symbol, 0) + 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.counts.append({})
                    self.next.append({})
                state = self.next[state][symbol]
            self.counts[state][END] = self.counts[state].get(END, 0) + 1
        self._merge_states()
        self.totals = [sum(c.values()) for c in self.counts]

    def _merge_states(self) -> None:
        settled = [0]
        waiting = deque((0, symbol) for symbol in sorted(self.next[0]))
        while waiting:
            parent, symbol = waiting.popleft()
            state = self.next[parent][symbol]
            if state in settled:
                continue
            for known in settled:
                if self._alike(known, state):
                    self.next[parent][symbol] = known
                    self._fold(known, state)
                    break
            else:
                settled.append(state)
            waiting.extend((s, x) for s in settled for x in sorted(self.next[s])
                           if self.next[s][x] not in settled and (s, x) not in waiting)
        number = {state: n for n, state in enumerate(settled)}
        self.counts = [self.counts[s] for s in settled]
        self.next = [{x: number[t] for x, t in self.next[s].items()} for s in settled]

    def _alike(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            first, second = self.counts[a], self.counts[b]
            n, m = sum(first.values()), sum(second.values())
            if not n or not m:
                continue
            limit = self.bound * (1 / sqrt(n) + 1 / sqrt(m))
            if any(abs(first.get(x, 0) / n - second.get(x, 0) / m) > limit for x in first.keys() | second.keys()):
                return False
            pairs.extend((self.next[a][x], self.next[b][x]) for x in self.next[a].keys() & self.next[b].keys())
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a subtree to the state that takes its place, and so on below."""
        pairs = [(into, tree)]
        while pairs:
            into, tree = pairs.pop()
            for symbol, count in self.counts[tree].items():
                self.counts[into][symbol] = self.counts[into].get(symbol, 0) + count
            for symbol, below in self.next[tree].items():
                if symbol in self.next[into]:
                    pairs.append((self.next[into][symbol], below))
                else:
                    self.next[into][symbol] = below

    def log_likelihood(self, text: str) -> float:
        """The natural log of the probability of `text` with its end; unseen steps restart at state 0."""
        state, total = 0, 0.0
        for symbol in [*text, END]:
            seen = self.counts[state].get(symbol, 0)
            total += log((seen + SMOOTHING) / (self.totals[state] + SMOOTHING * self.symbols))
            state = self.next[state].get(symbol, 0)
        return total
