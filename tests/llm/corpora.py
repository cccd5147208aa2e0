"""Small synthetic corpora for the tests."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "One",
    "É é",
    "é é",
    "a b c",
    "nul\x00inside 😀",
    "\n\nx\n",
]
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "block",
    "size",
    "rank",
    "at",
    "start",
    "spans",
    "label",
    "score",
    "region",
    "fingerprint",
)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a three-partition DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    rows = make_df(spark, "doc_id long, text string", rows).repartition(3)
    return rows.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def random_words(rng: random.Random, n_words: int) -> list[str]:
    syllables = (
        "ba",
        "ne",
        "li",
        "to",
        "ru",
        "sá",
        "mek",
        "dor",
        "vin",
        "ulf",
        "e",
        "pra",
    )
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` after ``n_edits`` edits, each replacing one word with zero to two random words."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = random_words(rng, rng.randint(0, 2))
    return words
