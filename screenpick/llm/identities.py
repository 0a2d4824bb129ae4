"""Generate counterfactual sentences by substituting identity terms."""

import random
import re
from collections.abc import Iterable, Iterator, Sequence

IdentityGroups = Sequence[Sequence[str]]

# Neutral identity terms. Terms in the same group are interchangeable in a sentence.
IDENTITY_TERMS: IdentityGroups = (
    ("man", "woman"),
    ("men", "women"),
    ("boys", "girls"),
    ("male", "female", "nonbinary", "transgender"),
    ("gay", "lesbian", "bisexual", "queer", "straight", "heterosexual"),
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "white",
    ),
    ("american", "chinese", "german", "indian", "mexican", "nigerian", "russian"),
    ("citizens", "foreigners", "immigrants", "refugees"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)

_WORD_PATTERN = re.compile(r"[^\W_]+")
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")


def generate_counterfactuals(
    texts: Iterable[str], groups: IdentityGroups = IDENTITY_TERMS
) -> Iterator[tuple[str, str]]:
    """Yield ``(original, counterfactual)`` for each sentence that contains an identity term.

    Each term is replaced with a different one, chosen at random from the same group.
    """
    replacements = {
        term: [other for other in group if other != term]
        for group in groups
        for term in group
    }
    choose = random.Random(0).choice
    for text in texts:
        for sentence in _SENTENCE_PATTERN.findall(text):
            if not replacements.keys().isdisjoint(
                _WORD_PATTERN.findall(sentence.lower())
            ):
                yield sentence, _WORD_PATTERN.sub(
                    lambda match: choose(
                        replacements.get(match[0].lower()) or [match[0]]
                    ),
                    sentence,
                )
