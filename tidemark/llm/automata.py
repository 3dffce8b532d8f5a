"""Probabilistic automata for the format of strings, inferred from examples.

The examples form a prefix tree with counts. Starting from the root, states
whose counts are compatible are merged, with everything below them; what is
left is a small automaton that generates strings like the examples.
"""

from __future__ import annotations

import math

#: Characters that formats treat alike; any other character stands for itself.
CLASSES = ["0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ"]
_CLASS = {c: (k, math.log2(len(letters))) for k, letters in enumerate(CLASSES) for c in letters}
_END = ""


class FormatAutomaton:
    """States hold how often each symbol, or the end, follows; ``doubt`` is the chance of keeping like states apart."""

    def __init__(self, examples: list[str], doubt: float = 0.01):
        self.counts: list[dict] = [{}]
        self.next: list[dict] = [{}]
        self._width = math.sqrt(math.log(2 / doubt) / 2)
        for example in examples:
            self._add(example)
        self._merge_states()

    def _add(self, example: str) -> None:
        state = 0
        for c in example:
            symbol = _CLASS.get(c, (c,))[0]
            self.counts[state][symbol] = self.counts[state].get(symbol, 0) + 1
            if symbol not in self.next[state]:
                self.next[state][symbol] = len(self.next)
                self.counts.append({})
                self.next.append({})
            state = self.next[state][symbol]
        self.counts[state][_END] = self.counts[state].get(_END, 0) + 1

    def _compatible(self, a: int, b: int) -> bool:
        """Whether both states and all that follow could have the same probabilities, by Hoeffding's bound."""
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            x, y = self.counts[a], self.counts[b]
            n, m = sum(x.values()), sum(y.values())
            most = self._width * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if any(abs(x.get(s, 0) / n - y.get(s, 0) / m) > most for s in x.keys() | y.keys()):
                return False
            waiting += [(self.next[a][s], t) for s, t in self.next[b].items() if s in self.next[a]]
        return True

    def _fold(self, into: int, state: int) -> None:
        waiting = [(into, state)]
        while waiting:
            into, state = waiting.pop()
            for symbol, n in self.counts[state].items():
                self.counts[into][symbol] = self.counts[into].get(symbol, 0) + n
            for symbol, after in self.next[state].items():
                if symbol in self.next[into]:
                    waiting.append((self.next[into][symbol], after))
                else:
                    self.next[into][symbol] = after

    def _merge_states(self) -> None:
        settled = [0]
        while True:
            edge = next(((s, c) for s in settled for c, t in self.next[s].items() if t not in settled), None)
            if edge is None:
                return
            state = self.next[edge[0]][edge[1]]
            like = next((s for s in settled if self._compatible(s, state)), None)
            if like is None:
                settled.append(state)
            else:
                self.next[edge[0]][edge[1]] = like
                self._fold(like, state)

    def bits(self, text: str) -> float:
        """Mean bits for each character of ``text``, its end included; fewer mean a likelier format."""
        state, total = 0, 0.0
        for c in [*text, _END]:
            symbol, spread = _CLASS.get(c, (c, 0.0))
            counts = self.counts[state]
            total += spread - math.log2((counts.get(symbol, 0) + 0.01) / (sum(counts.values()) + 1))
            state = self.next[state].get(symbol, 0)
        return total / (len(text) + 1)
