"""Small document tables, made up for the tests: copies, shared passages and odd rows."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, source string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def documents(seed, count=80):
    """Random texts of a small vocabulary with exact and edited copies, a common passage and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "naïve", "x y", "日本"]
    passage = rng.choices(vocabulary, k=30)
    texts = []
    for _ in range(count):
        kind = rng.random()
        if texts and kind < 0.15:
            texts.append(rng.choice(texts))
        elif texts and kind < 0.5:
            copy = words(rng.choice(texts))
            for _ in range(rng.randint(1, 3)):
                if copy:
                    copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "\n", "\t "]).join(copy))
        else:
            own = rng.choices(vocabulary, k=rng.choice([0, 1, 3, 5, 20, 90, 150]))
            if rng.random() < 0.4:
                own[len(own) // 2 : len(own) // 2] = passage
            texts.append(" ".join(own))
    texts += [None, "", " \n\t ", "one", "One", "a b c d", "A b\nc d"]
    return [(i, text, rng.choice(["a", "b", "b", "b", None, "É"])) for i, text in enumerate(texts)]
