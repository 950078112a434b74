"""Salted joins for skewed join keys."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundshift.operators.ordering import chunk_count

# Keys with fewer rows than this do not benefit from salting.
MIN_ROWS_PER_SALT = 256


def join_salted(
    large_df: DataFrame,
    small_df: DataFrame,
    key: str,
    key_counts: DataFrame,
    strategy: str | None = None,
) -> DataFrame:
    """Inner join on ``key``, salting the hot keys of ``large_df`` to distribute them across tasks.

    ``key_counts`` holds the number of ``rows`` per key in ``large_df`` and may omit rare keys. A
    key is hot if it exceeds one chunk's share of the rows, so fewer than ``chunk_count`` hot keys
    are broadcast. Their rows in ``small_df`` are replicated once per salt value.

    Pass a join hint as ``strategy`` if either side is exploded: Spark estimates its size from the
    rows before the explode and might broadcast it.
    """
    total_rows = key_counts.agg(F.sum("rows")).first()[0] or 0
    rows_per_salt = max(
        math.ceil(total_rows / chunk_count(large_df.sparkSession)), MIN_ROWS_PER_SALT
    )
    hot_keys = key_counts.filter(f"rows > {rows_per_salt}").selectExpr(
        key, f"int(ceil(rows / {rows_per_salt})) AS _salts"
    )
    salt_count = F.coalesce("_salts", F.lit(1))
    salted, replicated = (
        df.join(F.broadcast(hot_keys), key, "left") for df in (large_df, small_df)
    )
    salted = salted.withColumn("_salt", F.pmod(F.hash(*large_df.columns), salt_count))
    replicated = replicated.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    salted = salted.hint(strategy) if strategy else salted
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [key, "_salt"])
        .drop("_salt")
    )
