"""Synthetic text generators and brute-force reference implementations shared across tests."""

from __future__ import annotations

import os
import random
import re
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = """
    words keys lines hashes row result path tokens rank position owner order arc node tile size
    id group weight score draw rest first_rank kept count part offset body a.b
""".split()


def words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, count: int, words_per_line: int = 12) -> str:
    """Generate ``count`` words from random syllables, with one sentence per line."""
    rng = random.Random(seed)
    syllables = "ba de fi go ku la me ni po ru sé tö".split()
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)
    ]
    lines = (
        " ".join(tokens[i : i + words_per_line])
        for i in range(0, count, words_per_line)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def junk(seed: int, count: int) -> str:
    """Generate low-quality text: uppercase, symbol-heavy, or pipe-separated like a menu."""
    text = prose(seed, count)
    variants = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", "$$$ "),
        text.replace(" ", " | "),
    ]
    return variants[seed % 3]


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace ``num_replacements`` randomly chosen words with new ones."""
    rng, tokens = random.Random(seed), words(text)
    for i in rng.sample(range(len(tokens)), num_replacements):
        tokens[i] = f"edit{seed}x{i}"
    return " ".join(tokens)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "a b",
    "a a a a a a",
    " lead\n\n\ntrail \r\nlead\ntrail \r\n",
    "no\N{NO-BREAK SPACE}break\x85here\x1c \0 漢字 😀😀 É é",
    "#*$%&|<> <|endoftext|>",
    "x" * 70_000,
]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``COLLIDING_COLUMNS``, with that name as its value."""
    return df.withColumns({name: lit(name) for name in COLLIDING_COLUMNS})


def get_preserved_columns(df: DataFrame) -> set[str]:
    """Return the columns added by :func:`with_colliding_columns` that are unchanged in ``df``."""
    return {name for name, value in df.first().asDict().items() if value == name}


def get_tokenizer_file(name: str) -> str:
    """Return the path to a public tokenizer vocabulary file."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
