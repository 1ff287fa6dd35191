"""Small made-up documents with the odd cases that every operator must take."""

import random
import re

SCHEMA = "doc_id long, text string, size string, node string"  # the last two clash with names used inside


def passage(seed: int, words: int) -> str:
    """Invented prose, the same for the same seed."""
    chosen = random.Random(seed)
    common = ["the", "of", "and", "to", "a"]
    return " ".join(chosen.choice(common) if chosen.random() < 0.3 else
                    "".join(chosen.choice("abcdefgilmnorstu") for _ in range(chosen.randint(2, 9))) for _ in range(words))


def documents() -> list[tuple]:
    base = passage(1, 120)
    near = base.replace(base.split()[60], "changed", 1)
    texts = [None, "", "   \n\t", "one", "One", "two words", "the the the the the the the", base, base, base.upper(), near,
             near + " end", passage(2, 30) + "\n" + base[100:400], "ä€ " * 40, "x" * 70_000, passage(3, 9_000),
             passage(4, 40) + " ä" + base[:200], "a<|endoftext|>b", "'s it's \x1c   12345 !!", "ab" * 60 + "c" + "ab" * 60]
    return [(number * 3, text, "s", None) for number, text in enumerate(texts)]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
