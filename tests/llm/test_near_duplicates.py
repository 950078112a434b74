import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from groundshift.llm import near_duplicates, queries, queries_sql
from groundshift.llm.hyperminhash import Sketcher, estimate_jaccard, hash_shingles
from groundshift.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_documents_df,
    normalize_rows,
    generate_text,
)


def brute_force_near_duplicates(rows, length):
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - length + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + length]) for start in starts}
    group_ids = {doc_id: doc_id for doc_id in shingles if doc_id is not None}
    for a, b in combinations(group_ids, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted([group_ids[a], group_ids[b]])
            group_ids = {
                doc_id: low if value == high else value
                for doc_id, value in group_ids.items()
            }
    return [
        (key, len(shingles[key]), group_ids.get(key), group_ids.get(key) == key)
        for key, _ in rows
    ]


def numbered_words(start, end):
    return " ".join(f"w{n}" for n in range(start, end))


def generate_edge_case_docs():
    """Generate a near-threshold cluster, an overlap chain, a shared passage and minimal cases."""
    rng, texts = random.Random(0), []
    for _ in range(150):
        words = generate_text(30, 120).split()
        for position in rng.sample(range(0, 120, 10), rng.randint(1, 5)):
            words[position] = rng.choice("xy")
        texts.append(" ".join(words))
    texts += [numbered_words(10 * n, 10 * n + 100) for n in range(40)]
    texts += [
        f"{generate_text(31, 70)} {generate_text(400 + n, rng.randint(2, 40))}"
        for n in range(80)
    ]
    texts += ["a b c d e f g", "a b c d e f g h", "A  B\tc", "a b c", "a b", "É", "é"]
    texts += [generate_text(32, 50)] * 100 + [generate_text(6, 29_000)]
    rng.shuffle(texts)
    return EDGE_CASE_DOCS + list(enumerate(texts, 100))


@pytest.mark.parametrize(("length", "pack_bytes"), [(4, 60_000), (5, 1 << 21)])
def test_groups_match_brute_force_regardless_of_pack_size(spark, length, pack_bytes):
    rows = generate_edge_case_docs()
    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows), length, pack_bytes=pack_bytes
    )
    assert normalize_rows(groups_df.collect()) == normalize_rows(
        brute_force_near_duplicates(rows, length)
    )


def test_large_cluster_merges_without_comparing_all_packs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_remaining_visits", None)
    rows = [(n, f"{generate_text(40, 200)} copy {n}") for n in range(600)]
    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows), pack_bytes=100_000
    )
    assert groups_df.groupBy("component_id").count().collect() == [(0, 600)]


def test_texts_are_shuffled_between_packs_only_for_estimated_matches(
    spark, monkeypatch
):
    original_shortlisted = near_duplicates._shortlisted
    counts = []

    def shortlisted_spy(candidates_df, comparison):
        shortlisted_df = original_shortlisted(candidates_df, comparison)
        counts.append((candidates_df.count(), shortlisted_df.count()))
        return shortlisted_df

    monkeypatch.setattr(near_duplicates, "_shortlisted", shortlisted_spy)
    rows = [
        (n, f"{generate_text(50, 300)} {generate_text(1000 + n, 120)}")
        for n in range(400)
    ]
    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows), pack_bytes=100_000
    )
    assert groups_df.filter("kept").count() == len(rows)
    sketch_count, text_count = np.sum(counts, axis=0)
    assert sketch_count > 5 * len(rows) and text_count < sketch_count / 20


def test_ties_keep_row_with_smallest_extra_columns(spark):
    rows = [(1, "same words", source) for source in "cab"]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert drop_near_duplicates(docs_df).collect() == [(1, "same words", "a")]


def test_keeps_one_unmodified_row_per_group(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCS)
    expected = {tuple(row) for row in docs_df.collect() if row.doc_id != 9}
    assert normalize_rows(drop_near_duplicates(docs_df).collect()) == normalize_rows(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("shift", "similarity", "error"), [(200, 0.8, 0.005), (1800, 0, 0.0002)]
)
def test_jaccard_estimates_are_unbiased(shift, similarity, error):
    starts = [4000 * pair + offset for pair in range(300) for offset in (0, shift)]
    texts = pa.array([numbered_words(start, start + 1800) for start in starts])
    sketch_pairs = Sketcher()(hash_shingles(texts, 1)).reshape(300, 2, -1)
    estimates = [estimate_jaccard(pair[0], pair[1:])[0] for pair in sketch_pairs]
    assert np.mean(estimates) == pytest.approx(similarity, abs=error)


def test_query_matches_all_pairs_sql(spark, corpus, corpus_sql):
    actual = queries.near_duplicates(spark, corpus).collect()
    assert normalize_rows(actual) == normalize_rows(
        corpus_sql(queries_sql.NEAR_DUPLICATES_SQL)
    )
