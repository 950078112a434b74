"""Deterministic sampling for training and holdout sets."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def doc_id_bucket(n_buckets: int) -> Column:
    """Return the CRC-32 of ``doc_id`` cast to a string, modulo ``n_buckets``."""
    return F.crc32(F.col("doc_id").cast("string")) % n_buckets


def stratified_sample(
    texts: DataFrame, label_col: str, class_sizes: dict, limit: int
) -> DataFrame:
    """Sample up to ``limit`` distinct texts per class in ``class_sizes``, selected by text hash.

    ``class_sizes`` gives each class's distinct text count, used to drop most rows before shuffling.
    """
    # Oversample so that sampling variance is unlikely to leave a class below the limit.
    oversample_size = limit + 5 * math.sqrt(limit) + 10
    rates = (
        F.lit(value)
        for label, size in class_sizes.items()
        for value in (label, oversample_size / size)
    )
    hash_fraction = F.pmod(F.xxhash64("text"), F.lit(2**40)) / 2**40
    candidates = (
        texts.select(label_col, "text")
        .filter(hash_fraction < F.create_map(*rates)[F.col(label_col)])
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy(label_col).orderBy(hash_fraction))
    sampled = (
        candidates.withColumn("rank", rank).filter(F.col("rank") <= limit).drop("rank")
    )
    return sampled.repartition(
        texts.sparkSession.sparkContext.defaultParallelism, "text"
    )
