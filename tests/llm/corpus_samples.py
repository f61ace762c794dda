"""Small made-up corpora for the tests of the corpus operators."""

from __future__ import annotations

import random

WORDS = "river stone cloud table window garden paper silver winter music bridge letter".split()
SCHEMA = "doc_id long, text string, lang string, source string"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "s", "ed", "ing"]) + str(draw.randrange(40))
                    for _ in range(words))


def odd_rows() -> list[tuple]:
    """Plain texts between odd ones: missing, empty, blank, very long, non-ASCII, repeated."""
    copied = prose(1, 120)
    edited = copied.replace(copied.split()[60], "changed", 1)
    texts = [copied, edited, copied, None, "", "  \n\t ", "one", "É è 漢字 🎉 word", "same line\nsame line\n" * 40,
             prose(2, 30_000), "a" * 5000, prose(3, 15) + " " + " ".join(copied.split()[:40])]
    texts += [prose(seed, 60) for seed in range(10, 40)]
    return [(i, t, None if i % 7 == 3 else "en", None if i % 5 == 4 else f"s{i % 3}") for i, t in enumerate(texts)]


def folded(text: str | None) -> str:
    return (text or "").translate({i: i + 32 for i in range(65, 91)})
