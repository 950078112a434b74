import random
import re
import zlib

import pytest

from groundshift.llm import queries, queries_sql
from groundshift.llm.de_bruijn import find_repeated_paths
from groundshift.llm.repeated_spans import remove_repeated_spans
from groundshift.workspace import Scratch
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_documents_df,
    normalize_rows,
    generate_text,
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def doc_sort_key(doc):
    doc_id, text = doc
    return doc_id is not None, doc_id or 0, zlib.crc32((text or "").encode())


def brute_force_repeated_spans(docs, window):
    seen, results = set(), {}
    for doc in sorted(set(docs), key=doc_sort_key):
        words, removed_positions = split_words(doc[1]), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        results[doc] = doc[0], len(words), len(removed_positions), remaining_words
    return [results[doc] for doc in docs]


def generate_overlapping_docs():
    """Generate synthetic documents with copied, edited, spliced and self-repeating passages."""
    rng = random.Random(3)
    shared_text = generate_text(100, 60)
    docs = [
        (
            100 + n,
            f"{generate_text(n, 30)}\n{shared_text}\t {generate_text(-n - 1, n % 25)}",
        )
        for n in range(400)
    ]
    original = generate_text(1000, 300).split()
    for n in range(60):
        edited = list(original[rng.randrange(50) : rng.randrange(100, 301)])
        for _ in range(n % 4):
            edited[rng.randrange(len(edited))] = rng.choice(["Odd", "ödd"])
        docs.append((1000 - n, rng.choice([" ", "\r\n", " \v"]).join(edited)))
    docs += [(2000 + n, " ".join(rng.choices("ab", k=400))) for n in range(10)]
    periodic_texts = [
        "x " * 19,
        "x " * 20,
        "x " * 21,
        "y " * 500,
        "p q r " * 40,
        f"{shared_text} " * 3,
    ]
    return (
        docs
        + list(enumerate(periodic_texts, 3000))
        + [(50, shared_text), (50, f"also {shared_text}")]
    )


@pytest.mark.parametrize(("window", "bits"), [(20, 64), (20, 9), (3, 64), (1, 64)])
def test_span_removal_matches_brute_force(spark, window, bits):
    docs = generate_overlapping_docs() + EDGE_CASE_DOCS
    rows = remove_repeated_spans(make_documents_df(spark, docs), window, bits).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text)) for row in rows
    ]
    assert normalize_rows(actual) == normalize_rows(
        brute_force_repeated_spans(docs, window)
    )
    assert {row["a.b"] for row in rows} == {row.start for row in rows} == {"theirs"}

    words_by_doc = {doc_id: split_words(text) for doc_id, text in docs if doc_id != 50}
    for row in rows:
        for start, size, source_id, source_start in row.repeats:
            if {row.doc_id, source_id} <= words_by_doc.keys():
                source_span = words_by_doc[source_id][
                    source_start : source_start + size
                ]
                assert (
                    size >= window
                    and words_by_doc[row.doc_id][start : start + size] == source_span
                )


def test_preserves_whitespace_in_remaining_text(spark):
    docs = [
        (1, "one two three"),
        (2, "  Title\n\none  two\tthree end.\n"),
        (3, "é one two three"),
    ]
    rows = (
        remove_repeated_spans(make_documents_df(spark, docs), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == ["one two three", "  Title\n\nend.\n", "é "]


def test_paths_are_compacted_up_to_branch_points(spark):
    texts = ["x a b c d e f y", "z a b c d e f w", "v d e f u", "no edge repeats here"]
    walks_df = spark.createDataFrame(enumerate(texts), "walk long, text string")
    with Scratch(spark) as scratch:
        paths = find_repeated_paths(walks_df, 2, scratch).collect()
    path_texts = [
        (p.walk, " ".join(texts[p.walk].split()[p.position :][: p.n_words]))
        for p in paths
    ]
    expected = [
        (0, "a b c d"),
        (0, "d e f"),
        (1, "a b c d"),
        (1, "d e f"),
        (2, "d e f"),
    ]
    assert sorted(path_texts) == expected and len({p.path for p in paths}) == 2


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, corpus, corpus_sql):
    actual = queries.repeated_passages(spark, corpus).collect()
    assert any(0 < row.n_removed < row.n_words for row in actual)
    assert normalize_rows(actual) == normalize_rows(
        corpus_sql(queries_sql.REPEATED_PASSAGES_SQL)
    )
