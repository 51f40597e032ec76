"""Deterministic weighted finite-state transducers that emit one output symbol per input symbol."""

from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

State = Hashable
Symbol = Hashable


class Arc(NamedTuple):
    """A transition's target state, output symbol and weight."""

    state: State
    output: Symbol
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A transition table indexed by state number and input symbol. State 0 is the start state."""

    arcs: Sequence[Mapping[Symbol, Arc]]

    @classmethod
    def build(
        cls,
        alphabet: Iterable[Symbol],
        start: State,
        transition: Callable[[State, Symbol], Arc],
    ) -> "Transducer":
        """Build the transition table for all states reachable from ``start``."""
        symbols = list(alphabet)
        states = [start]
        state_ids = {start: 0}
        table = []
        while len(table) < len(states):
            row = {}
            for symbol in symbols:
                arc = transition(states[len(table)], symbol)
                if arc.state not in state_ids:
                    state_ids[arc.state] = len(states)
                    states.append(arc.state)
                row[symbol] = arc._replace(state=state_ids[arc.state])
            table.append(row)
        return cls(table)

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output into ``other``, multiplying weights."""

        def transition(state: tuple[int, int], symbol: Symbol) -> Arc:
            first = self.arcs[state[0]][symbol]
            second = other.arcs[state[1]][first.output]
            return Arc(
                (first.state, second.state), second.output, first.weight * second.weight
            )

        return Transducer.build(self.arcs[0], (0, 0), transition)

    def run(self, symbols: Iterable[Symbol]) -> Iterator[Arc]:
        """Yield the arc taken for each input symbol."""
        state = 0
        for symbol in symbols:
            arc = self.arcs[state][symbol]
            state = arc.state
            yield arc
