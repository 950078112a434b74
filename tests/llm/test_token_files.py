import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from groundshift.llm import queries
from groundshift.llm.range_coder import MAX_VOCAB_SIZE, compress, decompress
from groundshift.llm.token_files import read_token_files, write_token_files
from groundshift.llm.tokenizer import resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_DOCS, make_documents_df, normalize_rows

TOKENIZER_FILE = "word_bpe_49k.json"


def expected_token_rows(docs):
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
    offset = 0
    for doc_id, text in sorted(docs, key=lambda doc: (doc[0] is not None, doc[0])):
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        yield doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids
        offset += len(ids)


@settings(max_examples=40, deadline=None)
@given(
    st.integers(0, 5000),
    st.sampled_from([1, 2, 300, 50_000, MAX_VOCAB_SIZE]),
    st.booleans(),
)
def test_compression_round_trips_token_ids(count, vocab_size, skewed):
    rng = np.random.default_rng(count)
    ids = (
        -rng.zipf(1.5, count) % vocab_size
        if skewed
        else rng.integers(0, vocab_size, count)
    )
    assert np.array_equal(decompress(compress(ids, vocab_size), count, vocab_size), ids)


def bits_per_id(ids):
    compressed = compress(ids, 1000)
    assert np.array_equal(decompress(compressed, len(ids), 1000), ids)
    return 8 * len(compressed) / len(ids)


def test_compression_uses_each_context_order():
    rng = np.random.default_rng(1)
    assert bits_per_id(rng.integers(0, 16, 200_000)) < 4.4
    assert bits_per_id(np.tile(rng.permutation(999), 200)) < 0.5
    # Each ID has about eight successors here, but each bigram almost always has just one.
    assert bits_per_id(np.tile(rng.integers(0, 250, 2001), 100)) < 1


def test_rejects_out_of_vocabulary_ids():
    with pytest.raises(ValueError, match="vocabulary"):
        compress(np.array([0, 5]), 5)


@pytest.mark.parametrize("docs", [EDGE_CASE_DOCS, []])
def test_token_files_round_trip_all_documents_in_order(spark, tmp_path, docs):
    output_dir = str(tmp_path / "with space")
    write_token_files(
        make_documents_df(spark, docs),
        output_dir,
        resolve_tokenizer_path(TOKENIZER_FILE),
        1,
        block_ids=100,
    )
    actual = read_token_files(spark, output_dir).collect()
    assert normalize_rows(actual) == normalize_rows(expected_token_rows(docs))


def test_detects_corruption_and_ignores_orphan_files(spark, tmp_path):
    docs_df = make_documents_df(spark, [(1, "some words")])
    output_dir = str(tmp_path)
    write_token_files(docs_df, output_dir, resolve_tokenizer_path(TOKENIZER_FILE), 1)
    (shard,) = tmp_path.glob("shard-*.bin")
    (tmp_path / "shard-000000-lost.bin").write_bytes(shard.read_bytes()[:20])
    assert read_token_files(spark, output_dir).count() == 1

    # Deliberately flip one bit to corrupt the shard.
    shard_bytes = shard.read_bytes()
    shard.write_bytes(shard_bytes[:-1] + bytes([shard_bytes[-1] ^ 1]))
    with pytest.raises(Exception, match="damaged"):
        read_token_files(spark, output_dir).collect()
    with pytest.raises(FileExistsError):
        write_token_files(
            docs_df, output_dir, resolve_tokenizer_path(TOKENIZER_FILE), 1
        )


def test_query_round_trips_full_corpus(spark, corpus, corpus_texts):
    actual = queries.token_file_round_trip(spark, corpus).collect()
    assert normalize_rows(actual) == normalize_rows(
        r[:4] for r in expected_token_rows(corpus_texts.items())
    )
