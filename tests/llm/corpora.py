"""Small synthetic text corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from foreloom.functions.frames import create_from_records

# Column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "score",
    "digest",
    "node",
    "cuts",
    "result",
    "kept",
    "stays",
    "word",
    "a.b",
)


def generate_words(
    n_words: int, seed: object, syllables: str = "ka lo mi ra te su no pe di gu va zo"
) -> list[str]:
    """Generate random words of two to four syllables."""
    rng = random.Random(str(seed))
    syllable_choices = syllables.split()
    return [
        "".join(rng.choices(syllable_choices, k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]


def generate_text(n_words: int, seed: object) -> str:
    """Generate random text in eight-word sentences."""
    words = generate_words(n_words, seed)
    return " ".join(
        " ".join(words[i : i + 8]).capitalize() + "." for i in range(0, n_words, 8)
    )


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of at most two partitions from (id, text) pairs, and add the `CONFLICTING_COLUMNS`."""
    docs = create_from_records(spark, rows, "doc_id long, text string").coalesce(2)
    return docs.selectExpr("*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b "),
    (4, "word"),
    (5, generate_text(40, "twice")),
    (5, generate_text(40, "twice")),
    (5, generate_text(40, "same id")),
    (None, generate_text(40, "no id")),
    (None, None),
    (-7, "Ünï\x00cödé İß 日本語。😀 é <|endoftext|> #*$%&|<>"),
    (2**62, generate_text(60_000, "very long")),
    (8, "xy" * 4000),
]
EDGE_CASE_IDS = sorted((doc_id for doc_id, _ in EDGE_CASE_ROWS), key=repr)


def get_sorted_ids(rows: list) -> list[int | None]:
    """Return the document ids of collected rows, sorted in the same order as `EDGE_CASE_IDS`."""
    return sorted((row.doc_id for row in rows), key=repr)
