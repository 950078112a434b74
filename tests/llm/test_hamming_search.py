import random

import pytest

from groundshift.llm import hamming_search, queries, queries_sql
from groundshift.llm.hamming_search import nearest_codes, sign_code
from tests.llm.support import normalize_rows, with_conflicting_columns


def make_codes_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, code binary")
    )


def brute_force_knn(codes, query_codes, k):
    valid_codes = {(key, code) for key, code in codes if key is not None and code}
    for query_id, query in valid_codes & set(query_codes):
        distances = sorted(
            ((int.from_bytes(query) ^ int.from_bytes(code)).bit_count(), key)
            for key, code in valid_codes
            if len(code) == len(query)
        )
        for rank, (distance, key) in enumerate(distances[:k], 1):
            yield query_id, rank, key, distance


@pytest.mark.parametrize(("k", "broadcast_bytes"), [(1, 1 << 20), (12, 0)])
def test_search_matches_brute_force(spark, k, broadcast_bytes):
    rng = random.Random(k)
    common_code = rng.randbytes(8)
    codes = [(n, common_code if n % 3 == 0 else rng.randbytes(8)) for n in range(900)]
    codes += [(1000 + n, rng.randbytes(3)) for n in range(200)]
    edge_cases = [
        (-1, b"\0"),
        (-2, b"\xff"),
        (-3, None),
        (-4, b""),
        (None, common_code),
        codes[0],
        codes[1],
    ]
    query_codes = codes[::25] + edge_cases
    input_dfs = make_codes_df(spark, codes + edge_cases), make_codes_df(
        spark, query_codes
    )
    actual = nearest_codes(*input_dfs, k, broadcast_bytes).collect()
    assert normalize_rows(actual) == normalize_rows(
        brute_force_knn(codes + edge_cases, query_codes, k)
    )


def test_probes_index_once_per_radius_regardless_of_query_count(spark, monkeypatch):
    rng = random.Random(0)
    radii = []
    original_probe = hamming_search._MultiIndex.probe

    def spy_probe(index, searches, radius):
        radii.append(radius)
        return original_probe(index, searches, radius)

    monkeypatch.setattr(hamming_search._MultiIndex, "probe", spy_probe)
    # Pairs of codes at Hamming distance 5, all with the same first segment.
    base_codes = [rng.getrandbits(48) for _ in range(300)]
    codes = list(
        enumerate((base ^ mask).to_bytes(8) for base in base_codes for mask in (0, 31))
    )
    actual = nearest_codes(
        make_codes_df(spark, codes), make_codes_df(spark, codes), 2, 0
    ).collect()
    assert normalize_rows(actual) == normalize_rows(
        brute_force_knn(codes, codes, 2)
    ) and radii == [0, 1]


def test_returns_no_rows_when_either_input_is_empty(spark):
    codes_df = make_codes_df(spark, [(1, b"ab")])
    empty_df = make_codes_df(spark, [])
    assert (
        nearest_codes(codes_df, empty_df, 3).collect()
        == nearest_codes(empty_df, codes_df, 3).collect()
        == []
    )


def test_sign_codes(spark):
    vectors = [
        ([1.0, -1.0, 0.0, None, float("nan"), 2.0, 0.0, 0.5, 3.0],),
        ([],),
        (None,),
    ]
    codes = (
        spark.createDataFrame(vectors, "v array<float>")
        .select(sign_code("v"))
        .collect()
    )
    assert [row[0] for row in codes] == [bytes([0b10000101, 0b10000000]), None, None]


def test_query_has_full_recall(spark, corpus, corpus_sql):
    actual = queries.nearest_embeddings(spark, corpus).collect()
    assert actual and normalize_rows(actual) == normalize_rows(
        corpus_sql(queries_sql.NEAREST_EMBEDDINGS)
    )
