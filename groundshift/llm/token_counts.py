"""Count tokens, caching the counts by content digest so that no text is encoded twice.

The cache is a Parquet directory with one row per tokenizer version and content digest. It does not
store any text.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundshift.llm.batches import WorkerSingleton, map_texts, sanitize_text
from groundshift.llm.tokenizer import BpeTokenizer
from groundshift.workspace import list_child_names, checkpoint_to_parquet

CACHE_SCHEMA = "content_digest binary, n_tokens long, tokenizer_digest string"
_CACHE_KEY = ["tokenizer_digest", "content_digest"]

TokenCountFn = Callable[[pa.Array], pa.Array]


@dataclass(frozen=True)
class _TokenizerBackend:
    """A token counting backend. ``normalised`` removes only differences the tokenizer ignores."""

    library: str
    normalised: Column
    build_counter: Callable[[], TokenCountFn]


def _sentencepiece_backend(tokenizer_bytes: bytes) -> _TokenizerBackend:
    def load_model() -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=tokenizer_bytes)

    def build_counter() -> TokenCountFn:
        model = load_model()
        return lambda texts: pa.array(
            [len(model.encode(t)) for t in texts.to_pylist()], pa.int64()
        )

    with_markers, with_spaces = load_model().normalize(["▁a▁▁b▁", " a  b "])
    text = sanitize_text()
    normalised = (
        F.replace(text, F.lit("▁"), F.lit(" ")) if with_markers == with_spaces else text
    )
    return _TokenizerBackend(
        f"sentencepiece {sentencepiece.__version__}", normalised, build_counter
    )


def _huggingface_backend(tokenizer_bytes: bytes) -> _TokenizerBackend:
    def build_counter() -> TokenCountFn:
        tokenizer = BpeTokenizer(tokenizer_bytes)
        return lambda texts: tokenizer.encode(texts).value_lengths().cast(pa.int64())

    normalised = sanitize_text()
    if BpeTokenizer(tokenizer_bytes).ignores_spacing:
        normalised = F.trim(F.regexp_replace(normalised, r"\s+", " "))
    return _TokenizerBackend(
        f"tokenizers {tokenizers.__version__}", normalised, build_counter
    )


def read_cache(spark: SparkSession, cache_path: str) -> DataFrame:
    """Read the cached counts, or return an empty DataFrame if the cache does not exist yet.

    Rows are deduplicated because two runs may have appended the same entry.
    """
    if not list_child_names(spark, cache_path):
        return spark.createDataFrame([], CACHE_SCHEMA).limit(0)
    return (
        spark.read.schema(CACHE_SCHEMA).parquet(cache_path).dropDuplicates(_CACHE_KEY)
    )


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each full text, adding no special tokens.

    The tokenizer is a sentencepiece ``.model`` file or a Hugging Face tokenizers ``.json`` file.
    Its digest covers the file and the library version. One document is encoded per uncached content
    digest, and the new counts are appended to the cache before this function returns.

    Null text is treated as empty. Each input row produces one output row, including duplicates and
    rows with a null id, and empty input returns no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer_bytes = Path(tokenizer_path).read_bytes()
    backend = (
        _huggingface_backend
        if tokenizer_path.endswith(".json")
        else _sentencepiece_backend
    )(tokenizer_bytes)
    tokenizer_digest = hashlib.sha256(
        backend.library.encode() + b"\0" + tokenizer_bytes
    ).hexdigest()

    keyed_docs = docs.select(
        "doc_id",
        "text",
        F.lit(tokenizer_digest).alias("tokenizer_digest"),
        F.unhex(F.sha2(backend.normalised, 256)).alias("content_digest"),
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    digests = checkpoint_to_parquet(
        keyed_docs.withColumn("n_bytes", n_bytes).drop("text")
    )

    def read_cached_counts() -> DataFrame:
        return read_cache(spark, cache_path).filter(
            F.col("tokenizer_digest") == tokenizer_digest
        )

    # Join texts on document as well as digest, so that duplicate texts do not skew one task.
    row_key = F.xxhash64("doc_id")
    distinct_keys = digests.groupBy(_CACHE_KEY).agg(F.min(row_key).alias("row_key"))
    cache_misses = checkpoint_to_parquet(
        distinct_keys.join(read_cached_counts(), _CACHE_KEY, "left_anti")
    )
    if not cache_misses.isEmpty():
        uncached_docs = keyed_docs.withColumn("row_key", row_key).join(
            cache_misses, cache_misses.columns, "left_semi"
        )
        n_tokens = map_texts(WorkerSingleton(spark, backend.build_counter), "long")
        new_counts = uncached_docs.select(
            *_CACHE_KEY, n_tokens.alias("n_tokens")
        ).distinct()
        new_counts.write.partitionBy("tokenizer_digest").parquet(
            cache_path, mode="append"
        )
    # Materializing the counts makes this a plain join, so Spark can split skewed keys at runtime.
    counts = checkpoint_to_parquet(
        read_cached_counts().join(distinct_keys, _CACHE_KEY, "left_semi")
    )
    return digests.join(counts, _CACHE_KEY).select("doc_id", "n_bytes", "n_tokens")
