"""Small made-up documents for the tests: shared passages, edited copies, odd texts."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, n, vocabulary=400):
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(n)]


def documents():
    base, passage = words(1, 200), words(2, 60)
    edited = lambda k: [*base[:k], "edited", *base[k + 1:]]
    texts = [
        " ".join(base), " ".join(base).upper(), "  ".join(edited(50)), "\n".join(edited(120)), " ".join(words(3, 150)),
        " ".join([*words(4, 40), *passage, *words(5, 40)]), " ".join([*passage, *words(6, 90)]), " ".join(passage[:34]),
        "same " * 80, "", "   \n", None, "é ß 日本 \x1c word", "tiny text", "tiny text", " ".join(words(7, 3000)),
    ]
    return [(i, t, None if i % 5 == 0 else "en", ["a", "b", None, "c"][i % 4], 0) for i, t in enumerate(texts)]
