"""Builders for small test corpora. All texts are synthetic."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.llm.sql import get_sql_statement
from tests.builders import create_df
from tests.comparison import assert_matches_sql

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMN_NAMES = (
    """key KEY_ record place doc node root mask count size copies cut ranges spans leaks
found parts score kept host rule n_words a.b""".split()
)

_SYLLABLES = "ba ko ri mu ten sol van di pe lor an est gui zo ful".split()


def split_words(text: str | None) -> list[str]:
    """Split ``text`` into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(num_words: int, seed: int) -> str:
    """Generate ``num_words`` synthetic words that compress about as well as real text."""
    rng = Random(seed)
    words = (rng.choices(_SYLLABLES, k=rng.randint(1, 4)) for _ in range(num_words))
    return " ".join(map("".join, words))


def build_edge_case_texts() -> list[str | None]:
    """Return null, empty, blank, short, non-ASCII, oddly spaced, repetitive and very long texts."""
    return [
        None,
        "",
        " \t\r\n",
        "one",
        "Two WORDS",
        "12 34 ...",
        "naïve Éa\xa0b 漢字 😀 nul\0 \x1c " * 12,
        prose(70, -1).replace(" ", "\x0b\x0c", 9).replace(" ", "\r\n", 9),
        "a" * 300,
        "ab " * 150,
        prose(40_000, 990),
    ]


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    """Create a three-partition documents DataFrame. IDs start at 0 unless ``ids`` is given."""
    rows = [
        (doc_id, text, None, None if i % 5 == 0 else f"s{i % 3}", None)
        for i, (doc_id, text) in enumerate(
            zip(ids or range(len(texts)), texts, strict=True)
        )
    ]
    return create_df(spark, rows, DOCUMENT_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column with the literal ``extra`` for each of :data:`CONFLICTING_COLUMN_NAMES`."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def get_unchanged_columns(rows: list[dict]) -> set[str]:
    """Return the names of the conflicting columns that still hold ``extra`` in every row."""
    return {
        name
        for name in CONFLICTING_COLUMN_NAMES
        if all(row.get(name) == "extra" for row in rows)
    }


def collect_sorted_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts, sorted by the first column with nulls last."""
    return df.toArrow().sort_by(df.columns[0]).to_pylist()


def assert_query_matches_sql(query, spark: SparkSession, data_dir: str) -> None:
    """Assert that the query's columns and rows match the DuckDB statement of the same name."""
    assert_matches_sql(
        query(spark, data_dir), get_sql_statement(query.__name__), data_dir
    )
