"""Learn a probabilistic automaton from example strings with ALERGIA (Carrasco and Oncina, 1994).

The examples are inserted into a prefix tree. Starting from the root, each state is merged into an
earlier one if their suffix distributions are indistinguishable under the Hoeffding bound. A fixed
prefix remains a chain of states, while a random suffix collapses into a loop over its alphabet.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

# End-of-string sentinel.
_END_SYMBOL = ""

# Alphabet size used for smoothing: printable ASCII plus the end-of-string symbol.
_ALPHABET_SIZE = 96


@dataclass(eq=False, slots=True)
class _State:
    counts: Counter[str] = field(default_factory=Counter)
    targets: dict[str, _State] = field(default_factory=dict)


@dataclass(frozen=True)
class Automaton:
    """Per-state transitions (cost in bits, next state), plus the cost of unseen symbols.

    State 0 is the initial state. The last state is the fallback after a transition not seen in
    training, and uses only unigram symbol frequencies.
    """

    steps: Sequence[dict[str, tuple[float, int]]]
    unseen_bits: Sequence[float]

    @classmethod
    def learn(cls, examples: Iterable[str], significance: float = 0.01) -> Automaton:
        """Fit an automaton, ignoring example order. Lower ``significance`` merges more states."""
        root, unigrams = _State(), Counter()
        for example in sorted(examples):
            state = root
            for symbol in example:
                state.counts[symbol] += 1
                state = state.targets.setdefault(symbol, _State())
            state.counts[_END_SYMBOL] += 1
            unigrams.update([*example, _END_SYMBOL])

        states = [root]
        tolerance = math.sqrt(math.log(2 / significance) / 2)
        while frontier := [
            (s, y) for s in states for y, t in s.targets.items() if t not in states
        ]:
            parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
            state = parent.targets[symbol]
            merge_target = next(
                (s for s in states if _are_compatible(s, state, tolerance)), None
            )
            if merge_target is None:
                states.append(state)
            else:
                parent.targets[symbol] = merge_target
                _merge_subtree(state, merge_target)
        return cls._smoothed([*states, _State()], unigrams)

    @classmethod
    def _smoothed(cls, states: list[_State], unigrams: Counter[str]) -> Automaton:
        """Apply Witten-Bell smoothing, interpolating each state with the unigram frequencies."""
        smoothed_total = unigrams.total() + _ALPHABET_SIZE / 2
        state_ids = {state: i for i, state in enumerate(states)}

        def cost(state: _State, symbol: str | None) -> float:
            n_distinct = max(len(state.counts), 1)
            count = (
                state.counts[symbol]
                + n_distinct * (unigrams[symbol] + 0.5) / smoothed_total
            )
            return -math.log2(count / (state.counts.total() + n_distinct))

        transitions = [
            {
                y: (cost(state, y), state_ids[state.targets.get(y, states[-1])])
                for y in unigrams
            }
            for state in states
        ]
        return cls(transitions, [cost(state, None) for state in states])

    def bits(self, string: str) -> float:
        """Return the negative log2 likelihood of the entire string."""
        total, state = 0.0, 0
        for symbol in (*string, _END_SYMBOL):
            cost, state = self.steps[state].get(symbol) or (self.unseen_bits[state], -1)
            total += cost
        return total


def _are_compatible(state: _State, subtree: _State, tolerance: float) -> bool:
    """Check that symbol frequencies pass the Hoeffding test here and after every shared suffix."""
    stack = [(state, subtree)]
    while stack:
        left, right = stack.pop()
        n, m = left.counts.total(), right.counts.total()
        bound = tolerance * (n**-0.5 + m**-0.5)
        symbols = left.counts.keys() | right.counts.keys()
        if any(abs(left.counts[y] / n - right.counts[y] / m) > bound for y in symbols):
            return False
        # Counts never increase with depth, so stop once the sample is too small to fail the test.
        if m > tolerance**2:
            stack += [
                (left.targets[y], t)
                for y, t in right.targets.items()
                if y in left.targets
            ]
    return True


def _merge_subtree(subtree: _State, state: _State) -> None:
    """Merge a subtree's counts and transitions into the corresponding states under ``state``."""
    stack = [(subtree, state)]
    while stack:
        source, target = stack.pop()
        target.counts.update(source.counts)
        for symbol, child in source.targets.items():
            if target.targets.setdefault(symbol, child) is not child:
                stack.append((child, target.targets[symbol]))
