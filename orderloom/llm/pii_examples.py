"""Generate synthetic training examples for the PII model when the corpus has no PII labels.

Synthetic PII values and hard negatives, such as dates and order numbers, are embedded in words
sampled from the corpus. The examples are only used for training; no document is modified.
"""

from __future__ import annotations

import random
import re
import string
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm import corpus
from orderloom.llm.pii_spans import (
    CUES,
    KINDS,
    OTHER_CUES,
    TOP_LEVEL_DOMAINS,
    Span,
    passes_luhn,
)
from orderloom.llm.sampling import sample_by_hash, get_sampled_texts

# Placeholders: # = digit, N = digit 2-9, I = first digit of a card, L = Luhn check digit,
# O = octet (0-255), H = group of hex digits, W = word, T = top-level domain.
FORMATS = {
    "email": (
        "W@W.T",
        "W.W@W.T",
        "W.##@W#.W.T",
        "W_W@W-W.T",
        "W @ W.T",
        "W[at]W.T",
        "W(at)W(dot)T",
        "W [at] W [dot] T",
        "W.W (at) W (dot) T",
        "W at W dot T",
        "W dot W at W dot T",
    ),
    "ip": (
        "O.O.O.O",
        "O.O.O.O",
        "O[.]O[.]O[.]O",
        "H:H:H:H:H:H:H:H",
        "2001:H::H:H",
        "fe80::H:H:H:H",
    ),
    "card": (
        "I##############L",
        "I### #### #### ###L",
        "I###-####-####-###L",
        "I###.####.####.###L",
        "3### ###### ####L",
        "3#############L",
        "I###############",
        "I### #### #### ####",
    ),
    "phone": (
        "+1 (###) ###-####",
        "+1-N##-###-####",
        "+N# ## #### ####",
        "+N# # ## ## ## ##",
        "+N##########",
        "(N##) ###-####",
        "N##-###-####",
        "N##.###.####",
        "N## ### ####",
        "0N ## ## ## ##",
        "0N## #######",
        "0N#/#######",
        "0N# #### ####",
        "00N# ### #######",
    ),
}
HARD_NEGATIVE_FORMATS = (
    "20##-0#-1#",
    "1#.0#.20##",
    "0#/1#/19##",
    "19##-20##",
    "20##-1#-2# 1#:3#:4#",
    "1#:2#:3#",
    "N######",
    "N#######",
    "N#########",
    "1############",
    "N#############",
    "N#################",
    "N ### ###",
    "N.###.###",
    "N#.###.###.###",
    "N####.##",
    "#.########",
    "N#.####, N#.####",
    "978-#-###-#####-#",
    "v#.#.#.#",
    "#.##.#",
    "N##.N##.9##.N##",
    "HHHHHHHHHH",
    "HH-H-H-H-HHH",
    "## ## ## ## ## ## ## ##",
    "19## 19## 20## 20##",
    "#####-####",
    "W::W",
    "W@#.#.#",
    "W @W.W",
    "W @ #.##",
)

_CONTEXT_DOCS = 500
_CONTEXT_WORDS = 20_000


class Example(NamedTuple):
    """A short text labeled with all of its PII spans."""

    text: str
    spans: frozenset[Span]


def generate_synthetic_examples(
    docs: DataFrame, count: int, seed: int = 0
) -> list[Example]:
    """Generate `count` examples, using context words from a fixed-size sample of the documents."""
    sampled_ids = sample_by_hash(
        docs.select(corpus.doc_id()).dropna(), _CONTEXT_DOCS, "doc_id"
    )
    words = F.explode(F.regexp_extract_all("text", F.lit(r"\p{L}{1,20}"), 0)).alias(
        "word"
    )
    with corpus.workspace(docs.sparkSession, "words") as scratch:
        doc_words = scratch.save(
            get_sampled_texts(docs, sampled_ids).select(words, "doc_id")
        )
        sampled_words = (
            sample_by_hash(doc_words, _CONTEXT_WORDS, "word", "doc_id")
            .toArrow()["word"]
            .to_pylist()
        )
    generator = _ExampleGenerator(sampled_words or list(string.ascii_lowercase), seed)
    return [generator.example() for _ in range(count)]


class _ExampleGenerator(random.Random):
    """A seeded random generator of labeled examples."""

    def __init__(self, words: list[str], seed: int) -> None:
        super().__init__(seed)
        self._words = words
        self._alphabets = {
            "#": string.digits,
            "N": "23456789",
            "I": "3445556",
            "O": [str(number) for number in range(256)],
            "H": [f"{number:x}" for number in range(0, 1 << 16, 7)],
            "W": words,
            "T": TOP_LEVEL_DOMAINS,
        }

    def example(self) -> Example:
        """Generate an example with one or two PII values or hard negatives, which may be adjacent."""
        text, spans = self._prose(), set()
        for _ in range(self.choice((1, 1, 2))):
            kind = self.randrange(len(KINDS))
            is_pii = self.random() < 0.55
            # An order number can have the same format as a card; only the context cue distinguishes them.
            is_ambiguous_negative = (
                not is_pii and KINDS[kind] != "email" and self.random() < 0.15
            )
            if is_ambiguous_negative or self.random() < 0.3:
                cue = self.choice(CUES[KINDS[kind]] if is_pii else OTHER_CUES)
                text += self.choice((cue, cue.title())) + self.choice(
                    (" ", ": ", " no. ", "=")
                )
            formats = (
                FORMATS[KINDS[kind]]
                if is_pii or is_ambiguous_negative
                else HARD_NEGATIVE_FORMATS
            )
            value = self._fill(self.choice(formats))
            if is_pii:
                spans.add(Span(len(text), kind, len(text) + len(value)))
            text += value + self.choice((" ", " ", " ", ", ", ". ", "\n", "! ", "; "))
        return Example((text + self._prose()).rstrip(), frozenset(spans))

    def _prose(self) -> str:
        words = self.choices(self._words, k=self.randrange(6))
        return "".join(
            word + self.choice((" ", " ", " ", " ", ", ", ". ")) for word in words
        )

    def _fill(self, pattern: str) -> str:
        template = pattern.removesuffix("L")
        value = "".join(
            self.choice(self._alphabets.get(char, char)) for char in template
        )
        if not pattern.endswith("L"):
            return value
        digits = re.sub(r"\D", "", value)
        return value + next(
            check_digit
            for check_digit in string.digits
            if passes_luhn(digits + check_digit)
        )
