"""Helpers for generating synthetic text and small test DataFrames."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ka lo mi tu ren sha vé do pli zu an ix".split()

# Output and intermediate column names used by the operators, added to test inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = "digest row score spans variant node scope x0 kept found gaps mask task cell root host license".split()


def generate_text(
    seed: int, word_count: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(word_count)
    )


def replace_words(text: str, positions: Iterable[int], prefix: str = "changed") -> str:
    """Replace the word at each given position with `prefix` followed by that position."""
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def table(spark, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame, padding short rows with nulls and adding extra columns with conflicting names."""
    schema = StructType.fromDDL(ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    extra_columns = {
        name: F.lit("unrelated")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in schema.names
    }
    return spark.createDataFrame(arrow_table, schema).withColumns(extra_columns)


def create_documents_df(spark, rows: Iterable[tuple]) -> DataFrame:
    return table(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        rows,
    ).coalesce(3)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of `tests.builders.values`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
