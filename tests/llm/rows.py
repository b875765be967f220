"""Small made-up documents for the operator tests, odd ones included."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, size string, spans string"
WORDS = {"en": "the of and thing with from this were into over under house water light".split(),
         "de": "der die das über schön straße nicht auch einer würde grün mädchen größe".split()}


def document(rng: random.Random, lang: str, words: int) -> str:
    return " ".join(rng.choice(WORDS[lang]) for _ in range(words)).capitalize() + "."


def documents(spark, n: int = 80, odd: bool = True):
    """Documents of two languages; with ``odd``, also null, empty, blank, very long and repeated
    ones. The last three columns carry names that the operators use for their own results."""
    rng = random.Random(3)
    rows = [(i, document(rng, "en" if i % 2 else "de", rng.randint(5, 60)), "en" if i % 2 else "de", f"s{i % 3}")
            for i in range(n)]
    if odd:
        rows += [(n, None, None, None), (n + 1, "", "en", None), (n + 2, " \n\t ", "de", "s0"),
                 (n + 3, "12 34 !!", "en", "s1"), (n + 4, document(rng, "en", 30_000), "en", "s1"),
                 (n + 5, rows[0][1], "de", "s2"), rows[1], rows[1]]
    return spark.createDataFrame([(*r, len(r[1] or ""), "x", "y", "z") for r in rows], SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
