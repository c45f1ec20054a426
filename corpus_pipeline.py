"""Five-stage pipeline that turns raw documents into training tokens.

Each stage consumes the output of the previous one. All but the last return the columns of
``documents`` and drop any others. Every stage returns an empty table for empty input, and texts
are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.llm.byte_pairs import encode_texts, read_ranks
from fleetwake.llm.decontamination import drop_contaminated
from fleetwake.llm.language_id import identify_languages, train_language_model
from fleetwake.llm.near_duplicates import drop_near_duplicates
from fleetwake.llm.queries import read_corpus_table, surrogate_key
from fleetwake.llm.surrogates import replace_personal_data
from fleetwake.workspace import written

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on ``docs`` and filter out the texts it rejects.

    Null texts and texts without letters are dropped. The remaining rows are unchanged, including
    duplicates and null values.
    """
    predictions_df = identify_languages(docs, train_language_model(docs), keep=COLUMNS)
    return predictions_df.filter("NOT rejected").select(COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each group of near-duplicates to a single row with the smallest id.

    Rows with a null or blank text or a null id belong to no group and are retained.
    """
    return drop_near_duplicates(docs.select(COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts are retained."""
    return drop_contaminated(
        docs.select(COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and update ``n_chars`` for changed texts. No rows are dropped."""
    pseudonymised_df = replace_personal_data(docs, surrogate_key(spark), keep=COLUMNS)
    n_chars = F.when(F.size("surrogates") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return pseudonymised_df.withColumn("n_chars", n_chars).select(COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``token_ids`` and a round-trip check for each row. Null text is treated as empty."""
    return encode_texts(docs, read_ranks(), keep=["doc_id", "lang", "source"])


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", pseudonymise),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared directory as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
