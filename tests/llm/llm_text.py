"""Invented words for the tests of the corpus operators."""

import random

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "pe", "ra") for b in ("ba", "de", "fi", "go", "hu", "ja", "ko", "le")]


def prose(seed: int, count: int) -> list[str]:
    """Invented text, the same for every run."""
    chosen = random.Random(seed)
    return [chosen.choice(WORDS) + chosen.choice(WORDS) for _ in range(count)]
