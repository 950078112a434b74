"""Prepare raw documents for training: filter, deduplicate, pseudonymize and tokenize.

Each stage takes the session, the previous stage's output and the table directory. All stages but
the last preserve the input columns. Null or empty texts pass through every stage and produce no
tokens, and long texts are never truncated. Deduplication keeps the lowest id among near duplicates
and the smallest row among rows sharing an id. Empty input produces empty output. Extra columns are
passed through regardless of name, except that the last stage overwrites ``token_ids``, ``decoded``
and ``n_tokens``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundshift.llm.batches import temp_column_name
from groundshift.llm.bpe import encode_texts
from groundshift.llm.decontamination import drop_contaminated, split_items
from groundshift.llm.near_duplicates import drop_near_duplicates
from groundshift.llm.personal_data import replace_personal_data
from groundshift.llm.queries import WORD_TOKENIZER, read_corpus_table, get_surrogate_key
from groundshift.llm.tokenizer import resolve_tokenizer_path
from groundshift.llm.toxicity import drop_toxic, fit_toxicity
from groundshift.session import use_default_settings
from groundshift.workspace import new_folder, store

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless the session already configures a size.

    Each task holds a few batches off-heap. Stages are evaluated lazily, so the setting stays in
    effect after the stage returns; ``run`` restores it at the end.
    """
    spark.conf.set(
        _BATCH_BYTES_CONF_KEY, spark.conf.get(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)
    )


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the ``labels`` table."""
    _set_default_arrow_batch_size(spark)
    return drop_toxic(
        docs, fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of near duplicates (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(
        docs, split_items(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with surrogates and recompute ``n_chars`` for modified texts."""
    spans_col = temp_column_name()
    result_df = replace_personal_data(docs, get_surrogate_key(spark), output=spans_col)
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size(spans_col) > 0, F.length("text")).otherwise(
            F.col("n_chars")
        )
        result_df = result_df.withColumn("n_chars", n_chars)
    return result_df.drop(spans_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, the token count and the decoded text to each document."""
    _set_default_arrow_batch_size(spark)
    encoded_df = encode_texts(docs, resolve_tokenizer_path(WORD_TOKENIZER), decode=True)
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", pseudonymize),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with use_default_settings(spark, {_BATCH_BYTES_CONF_KEY: _BATCH_BYTES}):
        for name, stage in STAGES:
            docs = store(stage(spark, docs, sf_dir), new_folder(spark, name))
    return docs
