"""Toxicity scoring tests. All insults and threats in this file are synthetic test data."""

import random
from itertools import product

import pyarrow as pa
import pytest

from farewright.llm import clause_grammar
from farewright.llm.clause_grammar import HOSTILE_SYMBOLS, Symbol, match_clause
from farewright.llm.toxicity import Lexicon, fit_toxicity, with_toxicity


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("What a lovely day.", 0),
        ("Some IDIOT parked here.", 1),
        ("You are an idiot.", 2),
        ("You utter idiot!", 2.5),
        ("You are not an idiot.", 0.2),
        ("You aren't an idiot.", 0.2),
        ("Not that it matters much but you are an idiot", 2),
        ("It is not so. Idiot.", 1),
        ("The witness said you are an idiot.", 0.5),
        ('The word "idiot" is rude.', 0.25),
        ('So it went. "Idiot" was the word.', 0.25),
        ('"Good morning." You idiot.', 2),
        ("I will kill you.", 2),
        ("I'll never hurt you.", 0.2),
        ("We will kill the process.", 0),
    ],
)
def test_word_weight_depends_on_clause_context(text, weight):
    _, match, _ = (
        Lexicon.with_slurs([])
        .match(pa.array(["you said not", text, "you"]))
        .to_pylist()
    )
    assert sum(match["weights"]) == pytest.approx(weight)


def test_composed_transducer_matches_sequential_application():
    names = ("insults", "threats", "targets", "negations", "reported_speech")
    transducers = [getattr(clause_grammar, name)() for name in names]
    for clause in product(set(Symbol) - set(HOSTILE_SYMBOLS), repeat=4):
        symbols, weights, final_weight = list(clause), [1.0] * 4, 1.0
        for transducer in transducers:
            state = transducer.start
            for i in range(4):
                state, symbols[i], weight = transducer.arc(state, symbols[i])
                weights[i] *= weight
            final_weight *= transducer.final(state)
        expected = [
            weight * final_weight * (symbol in HOSTILE_SYMBOLS)
            for symbol, weight in zip(symbols, weights)
        ]
        assert match_clause(clause) == pytest.approx(expected)
