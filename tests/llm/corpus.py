"""Helpers for building small synthetic corpora."""

import random
import re

from casesift.execution import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sa", "té", "vo", "bri", "stu", "an", "el"]
FILLER_WORDS = ["the", "of", "and", "in", "to", "a"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS\n",
    "no break em space unit\x1fseparator nul\x00byte",
    "ÀÉÎ İstanbul ΟΔΟΣ é ́x 日本語のテキスト 😀😀",
    "it's <|endoftext|> 12,345.6 a.b.c",
    "x" * 3000,
    "again " * 3000,
]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random synthetic words with occasional line breaks."""
    parts, is_sentence_start = [], True
    for _ in range(num_words):
        word = (
            rng.choice(FILLER_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        )
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2])[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(parts).rstrip(" ,.\n") + "."


def split_words(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def make_documents(spark, texts, num_partitions: int = 3):
    """Create a documents DataFrame with a single source and sequential IDs starting at 0."""
    rows = [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    return create_literal_df(spark, rows, DOCUMENT_SCHEMA).repartition(num_partitions)


def with_conflicting_columns(df, *column_names: str):
    """Add placeholder columns with the given names, plus one whose name requires quoting."""
    return df.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in (*column_names, "odd.name")]
    )
