import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from groundshift.llm.tokenizer import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_documents_df,
    normalize_rows,
    generate_text,
)

BENCHMARK_ITEM = generate_text(500, 30)


def write_tables(spark, data_dir, docs, labels, benchmark_items):
    make_documents_df(spark, docs).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    benchmark_df = spark.createDataFrame(benchmark_items, "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")


def test_applies_all_stages_and_keeps_clean_and_edge_case_rows(spark, tmp_path):
    clean_docs = [(100 + n, generate_text(100 + n, 60)) for n in range(60)]
    # The insults and the email address are synthetic test data.
    toxic_docs = [
        (200 + n, f"{generate_text(200 + n, 60)} stupid idiot") for n in range(20)
    ]
    pii_doc = (300, f"{generate_text(300, 60)} jo@example.org")
    docs_to_drop = [
        (301, clean_docs[0][1] + " more"),
        (302, f"{generate_text(302, 60)} {BENCHMARK_ITEM}"),
    ]
    labels = [
        (doc_id, int(doc_id >= 200)) for doc_id, _ in clean_docs[:50] + toxic_docs[:15]
    ]
    write_tables(
        spark,
        tmp_path,
        [*EDGE_CASE_DOCS, *clean_docs, *toxic_docs, pii_doc, *docs_to_drop],
        labels,
        [(1, BENCHMARK_ITEM)],
    )

    actual = corpus_pipeline.run(spark, str(tmp_path)).collect()
    unchanged = [(row.doc_id, row.text) for row in actual if row.doc_id != 300]
    assert normalize_rows(unchanged) == normalize_rows(
        {doc for doc in EDGE_CASE_DOCS + clean_docs if doc[0] != 9}
    )
    (masked_text,) = (row.text for row in actual if row.doc_id == 300)
    assert (
        masked_text.startswith(generate_text(300, 60))
        and "@" in masked_text
        and masked_text != pii_doc[1]
    )
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path("word_bpe_49k.json")
    )
    assert all(
        row.token_ids == reference_tokenizer.encode(row.text or "").ids
        for row in actual
    )
    assert {(row.score, row.kept, row["a.b"]) for row in actual} == {("theirs",) * 3}


def test_empty_input_returns_no_rows_and_preserves_session_config(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


@pytest.mark.parametrize("name", ["decontamination", "personal_data"])
def test_stages_preserve_document_schema(spark, corpus, name):
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet")
    assert (
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus).dtypes
        == docs_df.dtypes
    )
