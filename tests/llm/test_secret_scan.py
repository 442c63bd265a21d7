"""Test secret scanning with fixed patterns and inferred formats.

All credentials are fake, and most are randomly generated.
"""

import hashlib
import random
import re
import string

import pytest

from panelcast.llm import queries
from panelcast.llm.automata import Automaton
from tests.helpers import column

CREDENTIAL_FORMATS = {
    "access": ("AKIA", string.ascii_uppercase + "234567", 16),
    "service": ("demo_key_", string.ascii_letters + string.digits, 30),
    "upper": ("", "0123456789ABCDEF", 40),
}
NON_SECRET_TEXT = (
    "internationalization configuration responsibilities characteristics implementation"
)


def generate_credentials(kind, n, seed):
    prefix, alphabet, length = CREDENTIAL_FORMATS[kind]
    rng = random.Random(seed)
    return [prefix + "".join(rng.choices(alphabet, k=length)) for _ in range(n)]


def base_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    assignments = re.finditer(assignment_pattern, text, re.I | re.A)
    spans = [("assign", *m.span()) for m in assignments if len(m[2]) >= 8]
    spans += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text)]
    spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text)]
    min_lengths = {"assign": 8, "access": 16, "hex": 32}
    return sorted(
        (s for s in spans if s[2] - s[1] >= min_lengths[s[0]]), key=lambda span: span[1]
    )


def test_state_merging_preserves_prefix_and_generalizes_random_suffix():
    examples = generate_credentials("access", 500, 0)
    automaton = Automaton.learn(examples)
    assert len(automaton.steps) <= 8
    assert automaton == Automaton.learn(reversed(examples))
    for held_out in generate_credentials("access", 20, 1):
        assert 16 * 5 < automaton.bits(held_out) < 16 * 5 + 10
        assert automaton.bits(held_out[::-1]) > automaton.bits(held_out) + 15
    for transitions, unseen_bits in zip(
        automaton.steps, automaton.unseen_bits, strict=True
    ):
        seen_prob = sum(2**-bits for bits, _ in transitions.values())
        assert seen_prob + (96 - len(transitions)) * 2**-unseen_bits == pytest.approx(1)
