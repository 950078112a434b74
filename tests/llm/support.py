"""Shared texts and DataFrame helpers for the corpus tests. All data is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "score digest start node component kept token_ids row_key host toxic matches spans a.b"
).split()


def generate_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate random pseudo-words, about 10% of which end with a full stop."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        + "." * (rng.random() < 0.1)
        for _ in range(num_words)
    )


EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (4, "1234 ... !!!"),
    (5, "It's a <|endoftext|> test: İstanbul, ΟΔΟΣ, ẹ́, 漢字かな, 🙂 \x00 <s>▁x"),
    (6, generate_text(6, 30_000)),
    (7, "ab" * 20_000),
    (8, generate_text(8, 40)),
    (8, generate_text(8, 40)),
    (9, generate_text(8, 40)),
    (None, generate_text(10, 40)),
    (-(2**63), "lowest"),
    (2**63 - 1, "highest"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    names = [name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns]
    return df.withColumns({name: F.lit("theirs") for name in names})


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, with extra columns to test name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )


def normalize_rows(rows) -> list[str]:
    return sorted(repr(tuple(row)) for row in rows)
