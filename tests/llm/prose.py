"""Synthetic text generators for tests."""

from random import Random

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va wé xi yö zu".split()


def words(rng: Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng: Random, word_count: int) -> str:
    return " ".join(words(rng, word_count))


def replace_random_words(rng: Random, text: str, edit_count: int) -> str:
    """Return the text with up to ``edit_count`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for word in words(rng, edit_count):
        tokens[rng.randrange(len(tokens))] = word
    return " ".join(tokens)


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()
