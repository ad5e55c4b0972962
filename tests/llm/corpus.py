"""Small synthetic corpora, and the edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from shelfcast.sources.tables import create_small_dataframe

# Extra columns whose names collide with the operators' intermediate or output columns.
COLLIDING_COLUMNS = """doc added row_key lookup_key salt group copies removed lines hash features probability
    prediction label score spans rate size n_tokens fingerprint toxicity component_id a.b""".split()


def generate_text(
    seed: int, n_words: int, syllables: str = "ba de fi go hu ka le mi no pu"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\v\f"),
    (-4, "\x00 ?! \U0001f6d2 İß́ x"),
    (-5, generate_text(-5_000, 40_000)),
    (2**62 + 1, "y" * 70_000),
    (-6, generate_text(-6_000, 30)),
    (-6, generate_text(-6_000, 30)),
    (None, generate_text(-7_000, 30)),
    (None, None),
]


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from rows of ID, text and, optionally, language and source.

    Also adds ``n_chars`` and the ``COLLIDING_COLUMNS``.
    """
    schema = "doc_id long, text string, lang string, source string"
    docs = create_small_dataframe(spark, rows, schema).withColumn(
        "n_chars", length("text").cast("long")
    )
    return docs.withColumns({name: lit(name) for name in COLLIDING_COLUMNS})


def write_corpus(data_dir: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def assert_preserves_columns(df: DataFrame, replaced: Sequence[str] = ()) -> None:
    """Assert that column names are unique and colliding columns not ``replaced`` remain strings."""
    assert len(set(df.columns)) == len(df.columns)
    assert {
        (name, "string") for name in COLLIDING_COLUMNS if name not in replaced
    } <= set(df.dtypes)
