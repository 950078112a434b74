"""Queries that run the corpus operators with standard settings on full tables in a directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundshift.llm.bpe import encode_texts
from groundshift.llm.decontamination import find_leaks, split_items
from groundshift.llm.hamming_search import nearest_codes, sign_code
from groundshift.llm.language import fit_languages, identify_languages
from groundshift.llm.near_duplicates import near_duplicate_groups
from groundshift.llm.personal_data import replace_personal_data
from groundshift.llm.repeated_spans import remove_repeated_spans
from groundshift.llm.sampling import doc_id_bucket
from groundshift.llm.style_tree import extract_main_text
from groundshift.llm.token_counts import count_tokens
from groundshift.llm.token_files import read_token_files, write_token_files
from groundshift.llm.tokenizer import resolve_tokenizer_path
from groundshift.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity
from groundshift.sources.tables import table_path
from groundshift.workspace import new_folder

log = logging.getLogger(__name__)

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
EOS_TOKEN_ID = 1
CONTEXT_TOKENS = 4096
NUM_NEIGHBOURS = 10

# Spark redacts configs with "secret" in their name from its logs. The default is for demos only.
SURROGATE_SECRET_CONF_KEY = "spark.groundshift.surrogates.secret"
DEMO_SURROGATE_KEY = "not a secret"


def read_corpus_table(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(sf_dir, table_name))


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's secret key for generating PII surrogates."""
    key = spark.conf.get(SURROGATE_SECRET_CONF_KEY, DEMO_SURROGATE_KEY)
    if key == DEMO_SURROGATE_KEY:
        log.warning(
            "%s is not set: anyone can reverse these surrogates",
            SURROGATE_SECRET_CONF_KEY,
        )
    return key.encode()


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    return encode_texts(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), decode=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.expr(
            "sha2(concat_ws(' ', cast(token_ids AS array<string>)), 256) AS ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write compressed token files and read back each document's location, length and checksum."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_dir = new_folder(spark, "tokens")
    write_token_files(
        docs, output_dir, resolve_tokenizer_path(WORD_TOKENIZER), EOS_TOKEN_ID
    )
    return read_token_files(spark, output_dir, with_ids=False)


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document with a cold cache, and flag context window overflows."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    cache_dir = new_folder(spark, "token-counts")
    counts = count_tokens(docs, resolve_tokenizer_path(PIECE_TOKENIZER), cache_dir)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language and language spans, holding out a third from training."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    docs = docs.withColumn("held_out", doc_id_bucket(3).eqNullSafe(1))
    predictions = identify_languages(docs, fit_languages(docs.filter("NOT held_out")))
    spans = F.to_json("spans").alias("spans")
    return predictions.select("doc_id", "held_out", "lang_pred", "score", spans)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    held_out = doc_id_bucket(5).eqNullSafe(0)
    scored = score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out)))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with the matched items and their overlap."""
    docs, items = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs.select("doc_id", "text"), split_items(items)).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_items"),
        F.to_json("leaks").alias("leaks"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th id by Hamming distance between sign bits."""
    vectors = read_corpus_table(spark, sf_dir, "embeddings")
    codes = vectors.select("vec_id", sign_code("embedding").alias("code"))
    return nearest_codes(codes, codes.filter("vec_id % 100 = 0"), NUM_NEIGHBOURS)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts = extract_main_text(read_corpus_table(spark, sf_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def pseudonymous_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and its number of replacements."""
    docs = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    pseudonymized = replace_personal_data(docs, get_surrogate_key(spark))
    return pseudonymized.select(
        "doc_id", "text", F.size("surrogates").alias("n_replaced")
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents with Jaccard similarity >= 0.8 on 4-word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, sf_dir, "documents"), shingle_words=4
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words in previously seen 20-word spans and hash the remaining text."""
    docs = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x09-\x0D\x20]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_spans(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )
