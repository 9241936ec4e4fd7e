"""Small test corpora. All texts, languages and labels are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from docklake.schemas import LONG, STRING, table_schema
from tests.builders import table

DOCUMENT_SCHEMA = table_schema(
    doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
)

SYLLABLES = {
    "aa": "ka ki ko mo mi na no ra ri su ta to".split(),
    "bb": "sch ung ber ein lich keit ver ü ach en tz".split(),
    "cc": "да не ско ва ли про ст ов ич ка".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r\n",
    "x",
    "12 34",
    "\x00",
    "a b c",
    "🦩 é 漢字",
    "a\x0bb\fc\rd",
]

# Operators' output and internal column names, variants of them, and a dotted name that is awkward in Parquet and SQL.
CONFLICTING_COLUMNS = (
    "score Record record_ doc version line lines numbers size key first node label example rank count tile band "
    "place number range_start from_split group part pool strength a.b"
).split()


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    """Generate sentences of synthetic words, with a few sentences per line."""
    tokens = []
    for _ in range(num_words):
        word = "".join(rng.choices(SYLLABLES[language], k=rng.choice([1, 2, 3, 3, 4])))
        tokens.append(word + rng.choices([" ", ", ", ". ", ".\n"], [20, 1, 1, 1])[0])
    return "".join(tokens).strip()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from ``(doc_id, text[, lang])`` tuples."""
    return table(
        spark, DOCUMENT_SCHEMA, [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(
    result_df: DataFrame, *overwritten_columns: str
) -> None:
    preserved_columns = [
        f"`{name}`" for name in CONFLICTING_COLUMNS if name not in overwritten_columns
    ]
    assert {
        value for row in result_df.select(preserved_columns).collect() for value in row
    } == {"mine"}


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(tuple(row) for row in df.select(*columns or df.columns).collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in an arbitrary but deterministic, null-safe order."""
    return sorted(rows, key=repr)
