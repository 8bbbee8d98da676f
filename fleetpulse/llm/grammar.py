"""A weighted finite-state grammar over word classes for scoring abusive clauses.

The grammar has five single-purpose transducers. Each starts in state 0 and maps a state and an
input symbol to the next state, an output symbol and a weight. Composition feeds each transducer's
output to the next and multiplies their weights. A clause's score is the total weight of the arcs on
which the cascade emits ABUSE.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

# Word classes (input symbols), and the output symbol emitted on a match.
SYMBOLS = range(10)
OTHER, INSULT, INTENSIFIER, VIOLENCE, INTENT, TARGET, NEGATION, REPORT, QUOTE, PAUSE = (
    SYMBOLS
)
ABUSE = len(SYMBOLS)

Arc = tuple[int, int, float]
Transducer = Callable[[int, int], Arc]

# Number of words for which a target, negation or statement of intent stays in scope.
_SCOPE_WORDS = 4


def insult(state: int, symbol: int) -> Arc:
    """Emit ABUSE for an insult, weighted higher directly after an intensifier or another insult."""
    if symbol == INSULT:
        return 1, ABUSE, 1.5 if state else 1.0
    return int(symbol == INTENSIFIER), symbol, 1.0


def threat(state: int, symbol: int) -> Arc:
    """Emit ABUSE for a violent verb whose object is a target, weighted higher with stated intent.

    Positive states count down the intent scope. Negative states mean the verb was just read.
    """
    with_intent, without_intent = -2, -1
    if symbol == VIOLENCE:
        return with_intent if state > 0 else without_intent, OTHER, 1.0
    if symbol == TARGET and state < 0:
        return 0, ABUSE, 5.0 if state == with_intent else 3.0
    return _update_scope(state, symbol, INTENT), symbol, 1.0


def target(state: int, symbol: int) -> Arc:
    """Upweight abuse that occurs shortly after a target is addressed."""
    return (
        _update_scope(state, symbol, TARGET),
        symbol,
        2.5 if state and symbol == ABUSE else 1.0,
    )


def negation(state: int, symbol: int) -> Arc:
    """Heavily downweight abuse within the scope of a negation."""
    return (
        _update_scope(state, symbol, NEGATION),
        symbol,
        0.1 if state and symbol == ABUSE else 1.0,
    )


def reported_speech(state: int, symbol: int) -> Arc:
    """Downweight abuse inside quotation marks or after a reporting verb."""
    direct, reported, quoted = range(3)
    if symbol == QUOTE:
        return direct if state == quoted else quoted, symbol, 1.0
    if symbol == REPORT and state == direct:
        return reported, symbol, 1.0
    return state, symbol, 0.2 if state != direct and symbol == ABUSE else 1.0


CASCADE = (insult, threat, target, negation, reported_speech)


@dataclass(frozen=True)
class Grammar:
    """A composed state machine: ``arcs[state][symbol]`` holds the next state and abuse weight."""

    arcs: list[list[tuple[int, float]]]

    def weigh(self, clause: Iterable[int]) -> float:
        """Return the total abuse weight of a clause, given as a sequence of word classes."""
        state, total = 0, 0.0
        for symbol in clause:
            state, weight = self.arcs[state][symbol]
            total += weight
        return total


def compose(transducers: Sequence[Transducer] = CASCADE) -> Grammar:
    """Compose transducers into one transition table over the reachable state combinations."""
    states = [(0,) * len(transducers)]
    state_ids = {states[0]: 0}
    arcs = []
    for state in states:
        row = []
        for symbol in SYMBOLS:
            next_state, output, weight = _step(transducers, state, symbol)
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            row.append((state_ids[next_state], weight if output == ABUSE else 0.0))
        arcs.append(row)
    return Grammar(arcs)


def _step(
    transducers: Sequence[Transducer], states: tuple[int, ...], symbol: int
) -> tuple[tuple[int, ...], int, float]:
    next_states, combined_weight = [], 1.0
    for transducer, state in zip(transducers, states):
        state, symbol, weight = transducer(state, symbol)
        next_states.append(state)
        combined_weight *= weight
    return tuple(next_states), symbol, combined_weight


def _update_scope(words_left: int, symbol: int, trigger_symbol: int) -> int:
    if symbol == trigger_symbol:
        return _SCOPE_WORDS
    return 0 if symbol == PAUSE else max(words_left - 1, 0)
