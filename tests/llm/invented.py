"""Builders for small test corpora. All words and texts are synthetic."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " One\ttwo\n",
    "one  TWO",
    "É \N{NO-BREAK SPACE} é\N{LINE SEPARATOR}x \x1c \x00 \U0001f680 e\N{COMBINING ACUTE ACCENT}",
    "say <|endoftext|> and<|startoftext|>then <|ENDOFTEXT|> it's 1234",
    "x" * 3000,
    "la " * 70,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """id row node parent version start spans digest block draw rate weight size copy
    position key_hash row_hash label tags score scores original language n_words kept""".split()


def generate_words(
    seed: int, length: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate random words in which repeated n-grams are unlikely."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(length)]


def text(seed: int, length: int) -> str:
    return " ".join(generate_words(seed, length))


def edited(words: list[str], *positions: int, mark: str = "") -> str:
    """Join the words into a text, replacing those at the given positions."""
    return " ".join(
        f"new{mark}{i}" if i in positions else word for i, word in enumerate(words)
    )
