import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from groundshift.llm import queries
from groundshift.llm.bpe import decode_ids, encode_texts
from groundshift.llm.tokenizer import BpeTokenizer, resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_DOCS, make_documents_df, normalize_rows

# Fragments whose tokenization depends on the surrounding text.
EDGE_CASE_FRAGMENTS = [
    *(
        "a",
        "aa",
        "Ab",
        "the",
        "ing",
        "'s",
        "'",
        "'ll",
        "7",
        "!",
        ".",
        " ",
        "  ",
        "\n",
        " ",
    ),
    *("<|endoftext|>", "<|ENDOFTEXT|>", "<|", "|>", "é", "̕" * 150, "́"),
    *("한", "É", "ß", "İ", "Σ", "漢", "🙂", "a" * 300, "!" * 200, " " * 300),
]


def generate_edge_case_docs(count):
    rng = random.Random(0)
    return [
        (
            100 + n,
            "".join(
                rng.choices(rng.sample(EDGE_CASE_FRAGMENTS, rng.randint(1, 8)), k=120)
            ),
        )
        for n in range(count)
    ]


def round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("leaf_chars", [301, 32_768])
def test_chunked_encoding_matches_full_text_encoding(spark, name, leaf_chars):
    path = resolve_tokenizer_path(name)
    rows = EDGE_CASE_DOCS + generate_edge_case_docs(150)
    tokenizer = Tokenizer.from_file(path)
    encoded_df = encode_texts(
        make_documents_df(spark, rows), path, decode=True, leaf_chars=leaf_chars
    )
    actual = encoded_df.select(
        "doc_id", "token_ids", "decoded", "digest", "`a.b`"
    ).collect()
    expected = [
        (doc_id, *round_trip(tokenizer, text), "theirs", "theirs")
        for doc_id, text in rows
    ]
    assert normalize_rows(actual) == normalize_rows(expected)


def test_per_word_encoding_matches_full_text_encoding():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    rng = random.Random(1)
    fragments = [*EDGE_CASE_FRAGMENTS[:-3], *map(chr, range(0x250)), *" " * 100]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(20_000)
    ]
    expected = [
        encoding.ids for encoding in Tokenizer.from_file(path).encode_batch(texts)
    ]
    assert (
        BpeTokenizer(Path(path).read_bytes()).encode(pa.array(texts)).to_pylist()
        == expected
    )


def test_byte_level_ids_decode_to_the_original_text(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    decoded = decode_ids(
        encode_texts(make_documents_df(spark, EDGE_CASE_DOCS), path), path
    ).collect()
    assert [row.decoded for row in decoded] == [row.text or "" for row in decoded]


def test_decoding_skips_null_and_invalid_token_ids(spark):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    rows = [(None,), ([],), ([320, None, -1, 10**6],)]
    decoded = decode_ids(
        spark.createDataFrame(rows, "token_ids array<int>"), path
    ).collect()
    assert [row.decoded for row in decoded] == ["", "", "a</w>"]


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_texts(
            make_documents_df(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
        ).collect()
        == []
    )


def test_query_hashes_token_ids_and_decoded_text(spark, corpus, corpus_texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc_id, text in corpus_texts.items():
        ids, decoded = round_trip(tokenizer, text)
        hash_inputs = " ".join(map(str, ids)), decoded
        digests = (hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs)
        expected.append((doc_id, len(ids), *digests))
    assert normalize_rows(
        queries.bpe_round_trip(spark, corpus).collect()
    ) == normalize_rows(expected)
