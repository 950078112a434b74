import itertools
import random

import pytest

from groundshift.llm.spelling import group_spelling_variants, extract_words
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_documents_df,
    normalize_rows,
    with_conflicting_columns,
)


def make_occurrences_df(spark, counts):
    counts_df = spark.createDataFrame(list(counts.items()), "word string, n int")
    return with_conflicting_columns(
        counts_df.selectExpr("word", "explode(sequence(1, n)) AS n")
    )


def one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    prefix_len = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[prefix_len + (len(a) == len(b)) :] == b[prefix_len + 1 :]


def brute_force_corrections(counts, min_letters=7):
    vocab = {w: n for w, n in counts.items() if w and len(w) >= min_letters and n >= 2}
    neighbors = {
        w: sorted((-n, v) for v, n in vocab.items() if one_edit_apart(w, v))
        for w in vocab
    }
    corrections = {
        w: ranked[0][1]
        for w, ranked in neighbors.items()
        if ranked and -ranked[0][0] >= 10 * vocab[w]
    }
    for word, n in vocab.items():
        root = word
        while root in corrections:
            root = corrections[root]
        yield word, corrections.get(word), root, n, len(neighbors[word]), vocab.get(
            corrections.get(word)
        )


def generate_vocabulary():
    rng = random.Random(5)
    counts = {}
    letters = "abcdeéÉß𝒳"
    for size in [*range(1, 12), 47, 48, 49, 50, 51, 97, 98, 99, 200] * 3:
        variants = ["".join(rng.choices(letters[: rng.randint(1, 9)], k=size))]
        for _ in range(12):
            word = rng.choice(variants)
            pos = rng.choice([0, len(word) // 2, len(word), rng.randint(0, len(word))])
            variants.append(
                word[:pos]
                + rng.choice(["", *letters])
                + word[pos + rng.randint(0, 1) :]
            )
        counts |= {word: rng.choice([1, 2, 2, 3, 20, 20, 200]) for word in variants}
    return counts | {None: 5, "": 5}


@pytest.mark.parametrize(("min_letters", "symbols"), [(7, 4), (1, 2), (2, 1), (7, 16)])
def test_grouping_matches_brute_force(spark, min_letters, symbols):
    counts = generate_vocabulary()
    variants_df = group_spelling_variants(
        make_occurrences_df(spark, counts), min_letters, symbols=symbols
    )
    assert normalize_rows(variants_df.collect()) == normalize_rows(
        brute_force_corrections(counts, min_letters)
    )


def test_handles_correction_chains_ties_and_very_long_words(spark):
    chain = {
        "abcdefgh": 20_000,
        "abcdefgx": 2000,
        "abcdefxx": 200,
        "abcdexxx": 20,
        "abcdxxx": 2,
    }
    tie = {"zzzzzzz": 2, "zzzzzzé": 20, "zzzzzzy": 20, "zzzzzzzz": 19}
    long_words = {
        "ab" * 50_000: 20,
        "ab" * 49_999 + "b": 2,
        "bb" + "ab" * 49_999: 2,
        "ba" * 50_000: 2,
    }
    counts = chain | tie | long_words
    actual = group_spelling_variants(make_occurrences_df(spark, counts)).collect()
    assert normalize_rows(actual) == normalize_rows(brute_force_corrections(counts))
    roots = {row.word: row.root for row in actual}
    assert (roots["abcdxxx"], roots["zzzzzzz"]) == ("abcdefgh", "zzzzzzy")


def test_groups_many_words_with_same_reduced_form(spark):
    suffixes = itertools.product("abcdefghi", repeat=3)
    counts = {
        "prefixed" + "".join(suffix): 2 + 40 * (n % 97 == 0)
        for n, suffix in enumerate(suffixes)
    }
    variants_df = group_spelling_variants(make_occurrences_df(spark, counts), symbols=1)
    assert normalize_rows(variants_df.collect()) == normalize_rows(
        brute_force_corrections(counts)
    )


def test_extracts_full_letter_runs_and_lowercases_only_ascii(spark):
    docs = [
        (1, "ÉLÉPHANTS, short; Straßenbahn9Überfall"),
        *EDGE_CASE_DOCS[:5],
        (7, "ab" * 20_000),
    ]
    words = [
        row.word for row in extract_words(make_documents_df(spark, docs)).collect()
    ]
    expected = [
        "ab" * 20_000,
        "endoftext",
        "stanbul",
        "straßenbahn",
        "ÉlÉphants",
        "Überfall",
    ]
    assert sorted(words) == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        group_spelling_variants(extract_words(make_documents_df(spark, []))).collect()
        == []
    )
