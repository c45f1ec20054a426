"""Helpers for building small test corpora. All words and texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.building import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """a b bucket count digest draw found kept kind label mention place rank rejected row
    score shard size slot surrogates token_ids value _values item_id lang_pred findings""".split()


def make_df_from_ddl(
    spark: SparkSession, rows: list[tuple], schema_ddl: str
) -> DataFrame:
    return make_df(spark, list(rows), StructType.fromDDL(schema_ddl))


def make_text_df(spark: SparkSession, rows) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame from pairs, or from texts with ids assigned from 0."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return make_df_from_ddl(spark, pairs, "doc_id long, text string")


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMNS
            if name not in rows.columns
        }
    )


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi nu pe ra si tu"
) -> str:
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def shingles(words: list, width: int = 5) -> set[tuple]:
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table: pa.Table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))
