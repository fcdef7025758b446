"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "north": "ka ki ku ta ti tu na ni nu la li".split(),
    "south": "bro gre sol dor mé rez vos pé ós".split(),
    "east": "да ро ми ле жу по вы ще".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "a b c d",
    "😀 𐍈𐍈 é \x00 ΣΊΣΥΦΟΣ",
    "<s> <|endoftext|>",
]
# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row size score kept counts stratum member root block draw origin copies spans bucket ids place sender to "
    "document chunk bits rejected redacted weight n_tokens _rank a.b"
).split()


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    full_rows = [
        (*row, None, None)[:4] + (None if row[1] is None else len(row[1]),)
        for row in rows
    ]
    return spark.createDataFrame(full_rows, SCHEMA)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add extra columns to check that operators are unaffected by column name collisions."""
    return docs.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def generate_text(seed: object, n_words: int, language: str = "north") -> str:
    """Generate seeded random text in a synthetic language."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace, treating None as empty."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sorted_rows(rows: Iterable) -> list[tuple]:
    """Return rows as tuples sorted by repr, for order-independent comparison with nulls and duplicates."""
    return sorted(map(tuple, rows), key=repr)
