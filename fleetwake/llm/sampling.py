"""Deterministic, size-limited stratified sampling of texts for model training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwake.operators.joins import join_lookup
from fleetwake.workspace import materialize_compacted

_DRAW_RANGE = 2**40
# Oversample so that random variation rarely leaves a quota unfilled.
_OVERSAMPLING_FACTOR = 2


def sample_per_label(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample distinct rows of ``label``, ``text`` and ``draw``, with an equal quota per label.

    The quotas sum to at most ``max_rows``, and each is filled if its label has enough texts. The
    pseudorandom ``draw`` is a hash of the text, so the sample is independent of ids and
    partitioning, and duplicate texts count once. For unsampled texts, only the hashes are
    shuffled. Rows with a null label or a null or empty text are excluded.
    """
    labelled = df.select("label", F.col("text").cast("string")).filter(
        F.col("label").isNotNull()
    )
    hashed = labelled.filter(F.col("text") != "").withColumn(
        "text_hash", F.xxhash64("text")
    )
    hashes = materialize_compacted(hashed.select("label", "text_hash").distinct())
    sampled = hashed.join(
        F.broadcast(_sample_hashes(hashes, max_rows)), hashes.columns, "semi"
    )
    return materialize_compacted(
        sampled.select("label", "text", hash_to_draw("text_hash")).distinct()
    )


def hash_to_draw(hash_col: str) -> Column:
    """Map the text's ``xxhash64`` in ``hash_col`` to a uniform ``draw`` in [0, 1)."""
    return (F.pmod(hash_col, F.lit(_DRAW_RANGE)) / _DRAW_RANGE).alias("draw")


def _sample_hashes(hashes: DataFrame, max_rows: int) -> DataFrame:
    """Select the distinct ``hashes`` with the lowest draws, up to each label's quota."""
    label_counts = materialize_compacted(
        hashes.groupBy("label").agg(F.count("*").alias("n_texts"))
    )
    quota = max_rows // max(label_counts.count(), 1)
    n_expected = (
        label_counts.agg(F.sum(F.least("n_texts", F.lit(quota)))).first()[0] or 0
    )
    draws = join_lookup(hashes, label_counts, ["label"]).select(
        "*", hash_to_draw("text_hash")
    )
    rank = F.row_number().over(Window.partitionBy("label").orderBy("draw", "text_hash"))
    n_candidates = _OVERSAMPLING_FACTOR * quota
    while True:
        candidates = draws.filter(
            F.col("draw") * F.col("n_texts") < n_candidates
        ).withColumn("place", rank)
        sampled = materialize_compacted(
            candidates.filter(F.col("place") <= quota).select(hashes.columns)
        )
        if sampled.count() == n_expected:
            return sampled
        n_candidates *= 2
