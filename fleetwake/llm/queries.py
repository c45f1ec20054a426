"""Jobs that run the corpus operators on a data directory with their production parameters."""

import hashlib
import logging
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.llm.batches import map_slices, sanitized_text
from fleetwake.llm.byte_pairs import Decoder, encode_texts, read_ranks
from fleetwake.llm.decontamination import find_contamination
from fleetwake.llm.language_id import identify_languages, train_language_model
from fleetwake.llm.near_duplicates import find_near_duplicates
from fleetwake.llm.quality import score_quality, train_quality_model
from fleetwake.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from fleetwake.llm.sharding import assign_shards, link_equal_values
from fleetwake.llm.surrogates import replace_personal_data
from fleetwake.llm.toxicity import learn_lexicon, score_toxicity
from fleetwake.llm.vector_search import quantise, top_inner_products
from fleetwake.operators.joins import join_lookup
from fleetwake.sources.tables import table_path
from fleetwake.workspace import materialize_compacted

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.fleetwake.surrogateSecret"

_DEMO_KEY = "fleetwake demonstration key"
_RECORD_OVERHEAD_BYTES = 16


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymisation key, or warn and fall back to the public demo key."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        logging.getLogger(__name__).warning(
            "set %s before real use", SURROGATE_KEY_SETTING
        )
    return (key or _DEMO_KEY).encode()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on a 75% split."""
    docs = _documents_with_fold(spark, data_dir, n_folds=4, held_out=2)
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model, keep=["doc_id", "held_out"])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 75% of a benchmark item."""
    tables = [
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    ]
    return find_contamination(*tables)


def token_digests(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Tokenise every document and return checksums of its token ids and their decoded bytes."""
    ranks = read_ranks(rank_file)

    def make_digest_fn():
        decoder = Decoder(ranks)

        def compute_digests(token_ids: pa.Array):
            packed = [
                ids.astype("<u4") for ids in token_ids.to_numpy(zero_copy_only=False)
            ]
            contents = packed, decoder.decode(token_ids).to_pylist()
            return [
                [hashlib.sha256(value).hexdigest() for value in column]
                for column in contents
            ]

        return compute_digests

    encoded = encode_texts(read_corpus_table(spark, data_dir, "documents"), ranks)
    schema = "ids_sha256 string, decoded_sha256 string"
    return map_slices(
        encoded, F.col("token_ids"), ["doc_id", "n_tokens"], schema, make_digest_fn
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spans of potential secrets in each document, marking likely leaks as ``owned``.

    A pattern's span covers the full match, so an assignment's span starts at the keyword. An
    ``owned`` span covers only the leaked value. Each document is treated as a repository, with
    its source as the owner.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    kinds = [*SECRET_PATTERNS, "owned"]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def make_span(kind: Column, start: Column, end: Column) -> Column:
        kind_order = F.array_position(F.lit(kinds), kind)
        label = F.concat_ws(":", kind, start, end)
        return F.struct(
            start.alias("start"), kind_order.alias("place"), label.alias("label")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(F.array_distinct(F.sort_array(spans)["label"]), ",")

    pattern_spans = F.transform(
        filter_findings("kind", *SECRET_PATTERNS),
        lambda x: make_span(x.kind, x.match_start, x.end),
    )
    owned_spans = F.transform(
        filter_findings("verdict", "live"),
        lambda x: make_span(F.lit("owned"), x.start, x.end),
    )
    return scan_secrets(
        docs, owner="source", repository="doc_id", with_match_start=True
    ).select(
        "doc_id",
        *(
            F.size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.concat(pattern_spans, owned_spans)).alias("spans"),
        F.size(F.array_distinct(owned_spans)).cast("long").alias("n_owned"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 75%."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def best_matching_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, find the five others with the highest inner product."""
    vectors = quantise(read_corpus_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a lexicon learned from 80% of the labels."""
    docs = _documents_with_fold(spark, data_dir, n_folds=5, held_out=0)
    lexicon = learn_lexicon(
        _join_labels(docs.filter("NOT held_out"), data_dir, "toxic")
    )
    scored = score_toxicity(docs, lexicon, keep=["doc_id", "held_out"])
    return scored.select("doc_id", "held_out", "score", _predict_label(0.5))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, using 75% of those labelled good as the trusted set."""
    docs = _documents_with_fold(spark, data_dir, n_folds=4, held_out=2)
    training = docs.filter("NOT held_out")
    trusted = _join_labels(training, data_dir, "quality").filter("quality = 1")
    scored = score_quality(
        docs, train_quality_model(trusted, training), ["doc_id", "held_out"]
    )
    return scored.select("*", _predict_label(0.7))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's text with personal data replaced by surrogates."""
    docs = read_corpus_table(spark, data_dir, "documents")
    replaced = replace_personal_data(docs, surrogate_key(spark))
    return replaced.select(
        "doc_id", "text", F.size("surrogates").cast("long").alias("n_replaced")
    )


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 40
) -> DataFrame:
    """Assign documents to shards balanced by row count, co-locating identical texts."""
    content = sanitized_text().cast("binary")
    metadata = F.struct(
        (F.length(content).cast("long") + _RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.unhex(F.sha2(content, 256)).alias("digest"),
    )
    by_id = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", metadata.alias("facts")
    )
    by_id = by_id.groupBy("doc_id").agg(F.min("facts").alias("facts"))
    docs = materialize_compacted(by_id.select("doc_id", "facts.*"))
    shards = assign_shards(docs, link_equal_values(docs, "digest"), n_shards)
    shards = shards.withColumnRenamed("doc_id", "placed_id")
    return docs.join(shards, F.col("doc_id").eqNullSafe(F.col("placed_id"))).select(
        *("doc_id", "size", "text_crc32"),
        F.lit("rows").alias("law"),
        *("shard", "slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _documents_with_fold(
    spark: SparkSession, data_dir: str, n_folds: int, held_out: int
) -> DataFrame:
    """Return ``doc_id``, ``text``, ``lang`` and a ``held_out`` flag based on the id's CRC32."""
    fold = F.crc32(F.col("doc_id").cast("string")) % n_folds
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", "text", "lang", fold.eqNullSafe(held_out).alias("held_out")
    )


def _join_labels(docs: DataFrame, data_dir: str, label: str) -> DataFrame:
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels").select(
        "doc_id", label
    )
    return join_lookup(docs, labels, ["doc_id"])


def _predict_label(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")


def _shingles_sql(table: str, key: str, words_sql: str) -> str:
    """Build DuckDB SQL with one row per ``id`` and distinct ``shingle``, plus the set ``size``."""
    return f"""(
    SELECT id, unnest(shingles) AS shingle, len(shingles) AS size
    FROM (SELECT id, list_distinct([array_to_string(words[i:i + 4], ' ')
                                    FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingles
          FROM (SELECT {key} AS id, {words_sql} AS words FROM {table}) WHERE len(words) > 0))"""


_ASCII_WORDS_SQL = rf"""regexp_extract_all(
    translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+')"""
_PLAIN_WORDS_SQL = r"""regexp_extract_all(
    regexp_replace(lower(text), '[^\pL\pM\pN\pZ\x09-\x0D]+', '', 'g'), '[\pL\pM\pN]+')"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE sets AS MATERIALIZED {_shingles_sql("documents", "doc_id", _ASCII_WORDS_SQL)},
links AS MATERIALIZED (
    SELECT a.id AS a, b.id AS b FROM sets a JOIN sets b USING (shingle)
    GROUP BY a.id, b.id HAVING 100 * count(*) >= 75 * (max(a.size + b.size) - count(*))),
reach(doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reach JOIN links ON a = member)
SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(member) AS component_id,
       doc_id = component_id AS kept
FROM reach LEFT JOIN (SELECT DISTINCT id, size FROM sets) ON id = doc_id GROUP BY doc_id
"""

BENCHMARK_LEAKS_SQL = f"""
WITH matches AS (
    SELECT held.id AS doc_id, item.id AS item, count(*) / max(item.size) AS share
    FROM {_shingles_sql("documents", "doc_id", _PLAIN_WORDS_SQL)} held
    JOIN {_shingles_sql("benchmark", "item_id", _PLAIN_WORDS_SQL)} item USING (shingle)
    GROUP BY ALL HAVING share >= 0.75)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items,
       first(item ORDER BY share DESC, item) AS item_id, coalesce(max(share), 0) AS containment
FROM documents LEFT JOIN matches USING (doc_id) GROUP BY doc_id
"""

BEST_MATCHES_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM (SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
      FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0)
QUALIFY rank <= 5
"""
