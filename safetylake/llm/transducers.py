"""Deterministic weighted finite-state transducers and their composition."""

from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import NamedTuple

Symbol = str
State = Hashable
Rule = Callable[[State, Symbol], tuple[State, Symbol, float]]


class Arc(NamedTuple):
    target: int
    output: Symbol
    weight: float


class Transducer:
    """A transducer with one weighted arc per state and input symbol. State 0 is the start state."""

    def __init__(self, alphabet: Iterable[Symbol], start: State, rule: Rule) -> None:
        """Build the transition table of reachable states. ``rule`` maps (state, symbol) to (target, output, weight)."""
        self.alphabet = tuple(alphabet)
        self.arcs: list[dict[Symbol, Arc]] = []
        states, state_to_id = [start], {start: 0}
        for state in states:
            self.arcs.append({})
            for symbol in self.alphabet:
                target, output, weight = rule(state, symbol)
                if target not in state_to_id:
                    state_to_id[target] = len(states)
                    states.append(target)
                self.arcs[-1][symbol] = Arc(state_to_id[target], output, weight)

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that applies ``other`` to this transducer's output. Weights are multiplied."""

        def apply_composed_rule(
            states: tuple[int, int], symbol: Symbol
        ) -> tuple[State, Symbol, float]:
            inner = self.arcs[states[0]][symbol]
            outer = other.arcs[states[1]][inner.output]
            return (
                (inner.target, outer.target),
                outer.output,
                inner.weight * outer.weight,
            )

        return Transducer(self.alphabet, (0, 0), apply_composed_rule)

    def run(self, symbols: Iterable[Symbol]) -> Iterator[Arc]:
        """Yield the arcs traversed while consuming ``symbols``."""
        state = 0
        for symbol in symbols:
            arc = self.arcs[state][symbol]
            state = arc.target
            yield arc
