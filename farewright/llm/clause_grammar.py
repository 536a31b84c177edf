"""A grammar for scoring abusive clauses, composed from weighted finite-state transducers.

A lexicon maps each word in a clause to a symbol. Five small transducers then rewrite the symbols in
sequence, and their weights are multiplied: a hostile word scores higher when the clause has a
target, and lower when it is negated or appears in reported speech.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from enum import IntEnum, auto
from functools import cache, reduce


class Symbol(IntEnum):
    """Token categories. ``INSULT`` and ``THREAT`` are emitted by transducers, not by a lexicon."""

    WORD = 0
    QUOTE = auto()
    SLUR = auto()
    INTENSIFIER = auto()
    VIOLENCE = auto()
    INTENT = auto()
    TARGET = auto()
    NEGATION = auto()
    REPORT = auto()
    INSULT = auto()
    THREAT = auto()


HOSTILE_SYMBOLS = (Symbol.INSULT, Symbol.THREAT)

# English cue words by symbol. Tokens split on apostrophes, hence "ll" ("I'll") and "t" ("isn't").
CUE_WORDS = {
    Symbol.SLUR: "bastard clown coward creep disgusting dumb fool freak garbage idiot idiots "
    "imbecile jerk loser losers moron morons pathetic scum stupid trash vermin worthless",
    Symbol.INTENSIFIER: "absolute bloody complete such total utter",
    Symbol.VIOLENCE: "beat burn destroy hurt kill murder punch shoot stab strangle",
    Symbol.INTENT: "going gonna ll shall should want will",
    Symbol.TARGET: "he her him she them they you your yourself yourselves",
    Symbol.NEGATION: "hardly neither never no nobody nor not t",
    Symbol.REPORT: "according alleged called claimed quoted reported said says told wrote",
}

INTENSIFIER_WEIGHT = 1.25
NO_INTENT_WEIGHT = 0.5
TARGETED_WEIGHT = 2.0
NEGATION_WEIGHT = 0.1
REPORTED_SPEECH_WEIGHT = 0.25
CUE_WINDOW_SIZE = 4


@dataclass(frozen=True)
class Transducer:
    """A deterministic finite-state transducer with real-valued weights.

    ``arc`` maps a state and an input symbol to the next state, an output symbol and a weight.
    ``final`` returns the final weight of the state in which a clause ends.
    """

    start: Hashable
    arc: Callable[[Hashable, Symbol], tuple[Hashable, Symbol, float]]
    final: Callable[[Hashable], float] = lambda state: 1.0

    def then(self, other: Transducer) -> Transducer:
        """Compose with ``other``, which reads this transducer's output. Arcs are built lazily."""

        @cache
        def arc(states, symbol):
            first_state, intermediate_symbol, first_weight = self.arc(states[0], symbol)
            second_state, output_symbol, second_weight = other.arc(
                states[1], intermediate_symbol
            )
            return (
                (first_state, second_state),
                output_symbol,
                first_weight * second_weight,
            )

        def final(states):
            return self.final(states[0]) * other.final(states[1])

        return Transducer((self.start, other.start), arc, final)


def insults() -> Transducer:
    """Tag slurs as insults, upweighting those directly after an intensifier or another slur."""

    def arc(is_intensified, symbol):
        if symbol == Symbol.SLUR:
            return True, Symbol.INSULT, INTENSIFIER_WEIGHT if is_intensified else 1.0
        return symbol == Symbol.INTENSIFIER, symbol, 1.0

    return Transducer(False, arc)


def threats() -> Transducer:
    """Tag violent verbs as threats, downweighting those outside an intent word's cue window."""

    def arc(remaining, symbol):
        if symbol == Symbol.VIOLENCE:
            return remaining, Symbol.THREAT, 1.0 if remaining else NO_INTENT_WEIGHT
        return (
            CUE_WINDOW_SIZE if symbol == Symbol.INTENT else max(remaining - 1, 0),
            symbol,
            1.0,
        )

    return Transducer(0, arc)


def targets() -> Transducer:
    """Upweight clauses that target a person, and zero out those with no target or insult."""

    def arc(seen, symbol):
        return seen | ({symbol} & {Symbol.TARGET, Symbol.INSULT}), symbol, 1.0

    def final(seen):
        return (
            TARGETED_WEIGHT if Symbol.TARGET in seen else float(Symbol.INSULT in seen)
        )

    return Transducer(frozenset(), arc, final)


def negations() -> Transducer:
    """Heavily downweight hostile tokens in the cue window after a negation."""

    def arc(remaining, symbol):
        weight = NEGATION_WEIGHT if remaining and symbol in HOSTILE_SYMBOLS else 1.0
        return (
            CUE_WINDOW_SIZE if symbol == Symbol.NEGATION else max(remaining - 1, 0),
            symbol,
            weight,
        )

    return Transducer(0, arc)


def reported_speech() -> Transducer:
    """Downweight hostile tokens attributed to others by a reporting verb or quotation marks."""

    def arc(state, symbol):
        attributed, quoted = state
        weight = (
            REPORTED_SPEECH_WEIGHT
            if (attributed or quoted) and symbol in HOSTILE_SYMBOLS
            else 1.0
        )
        state = (
            attributed or symbol == Symbol.REPORT,
            quoted != (symbol == Symbol.QUOTE),
        )
        return state, symbol, weight

    return Transducer((False, False), arc)


@cache
def grammar() -> Transducer:
    """Return the composition of all five transducers."""
    transducers = (insults(), threats(), targets(), negations(), reported_speech())
    return reduce(Transducer.then, transducers)


def match_clause(symbols: Iterable[Symbol]) -> list[float]:
    """Return the hostility weight of each token in a clause, with zero for non-hostile tokens."""
    transducer, weights = grammar(), []
    state = transducer.start
    for symbol in symbols:
        state, output_symbol, weight = transducer.arc(state, symbol)
        weights.append(weight if output_symbol in HOSTILE_SYMBOLS else 0.0)
    final_weight = transducer.final(state)
    return [weight * final_weight for weight in weights]
