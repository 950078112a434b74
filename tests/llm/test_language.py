import re
import zlib
from collections import Counter
from functools import cache
from itertools import pairwise

import numpy as np
import pytest

from groundshift.llm import queries
from groundshift.llm.language import fit_languages, identify_languages
from groundshift.llm.sampling import stratified_sample
from groundshift.llm.viterbi import decode_best_spans
from tests.llm.support import (
    EDGE_CASE_DOCS,
    SYLLABLES,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

LANGUAGES = {
    "open": SYLLABLES,
    "closed": "strum blick ard onk ext ulf isch amp".split(),
    "cyrillic": "ба де фи го ху ка ле ми".split(),
}


def best_path_score(scores, penalty):
    totals = np.zeros(scores.shape[1])
    for row in scores:
        totals = np.maximum(totals, totals.max() - penalty) + row
    return totals.max()


@pytest.mark.parametrize("penalty", [0, 7, 400])
def test_decoded_path_scores_match_reference_viterbi(penalty):
    scores = np.random.default_rng(penalty).integers(-9, 1, (3000, 4)).astype(np.int32)
    scores[1000:1400] = 0
    bounds = np.array([0, 0, 1, 64, 65, 2500, 3000, 3000])
    starts, labels = decode_best_spans(scores, bounds, penalty)
    path = np.repeat(labels, np.diff(starts, append=len(scores)))
    for start, end in pairwise(bounds):
        emission_score = scores[np.arange(start, end), path[start:end]].sum()
        num_switches = np.count_nonzero(np.diff(path[start:end]))
        assert emission_score - penalty * num_switches == best_path_score(
            scores[start:end], penalty
        )


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (lang, generate_text(n, 80, syllables))
        for lang, syllables in LANGUAGES.items()
        for n in range(30)
    ]
    rows += [("open", generate_text(99, 80)), (None, "unlabelled"), ("unwritten", None)]
    train_df = with_conflicting_columns(
        spark.createDataFrame(rows, "lang string, text string")
    )
    return fit_languages(train_df, docs_per_language=20)


def test_spans_detect_language_switches_and_ignore_single_foreign_word(spark, profiles):
    parts = [generate_text(50, 30, LANGUAGES[lang]).rstrip(".") for lang in LANGUAGES]
    parts[0] += " strumblick " + generate_text(51, 60).rstrip(".")
    (row,) = identify_languages(
        make_documents_df(spark, [(1, " 🙂 ".join(parts))]), profiles
    ).collect()
    assert [(s.lang, row.text[s.start : s.end]) for s in row.spans] == list(
        zip(LANGUAGES, parts)
    )
    assert row.lang_pred == "open" and 0.4 < row.score < 0.7


def test_edge_case_documents_get_a_language_or_und(spark, profiles):
    rows = EDGE_CASE_DOCS + [(20, "ภาษาไทย"), (21, "\u0301 7")]
    predictions = identify_languages(make_documents_df(spark, rows), profiles).collect()
    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in rows]
    by_id = {row.doc_id: (row.lang_pred, row.score) for row in predictions}
    assert {by_id[n] for n in (1, 2, 3, 4, 21)} == {("und", 0.0)}
    assert by_id[6] == by_id[8] == by_id[None] == ("open", 1.0)
    assert by_id[20] == ("open", pytest.approx(1 / 3))


def test_handles_empty_training_data_and_empty_input(spark):
    empty_profiles = fit_languages(
        spark.createDataFrame([], "lang string, text string")
    )
    docs = make_documents_df(spark, [(1, "words"), (2, None)]).repartition(2, "doc_id")
    assert [
        row.lang_pred for row in identify_languages(docs, empty_profiles).collect()
    ] == ["und"] * 2
    assert (
        identify_languages(make_documents_df(spark, []), empty_profiles).collect() == []
    )


def test_query_accuracy_on_held_out_documents(spark, corpus, corpus_rows):
    langs = {row["doc_id"]: row["lang"] for row in corpus_rows("documents")}
    predictions = queries.document_languages(spark, corpus).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(langs)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    eval_rows = [
        row
        for row in predictions
        if row.held_out and langs[row.doc_id] and row.lang_pred != "und"
    ]
    assert np.mean([row.lang_pred == langs[row.doc_id] for row in eval_rows]) > 0.96


def test_duplicates_do_not_reduce_sample_size(spark):
    duplicates_df = spark.range(200_000).selectExpr(
        "'x' AS lang", "concat('ab', least(id, 1000)) AS text"
    )
    duplicates_df = duplicates_df.selectExpr(
        "lang", "translate(text, '0123456789', 'cdefghijkl') AS text"
    )
    actual = fit_languages(duplicates_df)
    expected = fit_languages(duplicates_df.distinct())
    assert np.array_equal(actual.gram_scores, expected.gram_scores)
    counts = [
        stratified_sample(duplicates_df, "lang", {"x": 1001}, n).count()
        for n in (5000, 300)
    ]
    assert counts == [1001, 300]


def test_query_matches_unhashed_ngram_reference_model(spark, corpus, corpus_rows):
    def split_words(text):
        return re.findall(r"[^\W\d_]{1,64}", (text or "").lower())

    def extract_ngrams(word):
        padded = f" {word} "
        return [
            padded[n : n + k]
            for k in (1, 2, 3, 4)
            for n in range(len(padded) - max(k, 2) + 1)
        ]

    rows = corpus_rows("documents")
    train_docs = {
        (r["lang"], r["text"]) for r in rows if zlib.crc32(b"%d" % r["doc_id"]) % 3 != 1
    }
    counts = {lang: Counter() for lang, _ in train_docs if lang}
    for lang, text in (pair for pair in train_docs if pair[0]):
        counts[lang].update(
            ngram for word in split_words(text) for ngram in extract_ngrams(word)
        )
    totals = np.array([[counter.total()] for counter in counts.values()])

    @cache
    def score_word(word):
        ngram_counts = np.array(
            [
                [counter[ngram] for ngram in extract_ngrams(word)]
                for counter in counts.values()
            ]
        )
        log_likelihoods = np.log(ngram_counts / totals + 1e-7).sum(axis=1)
        return np.maximum((log_likelihoods - log_likelihoods.max()) / 4, -8)

    def predict_language(text):
        path_scores = np.zeros(len(counts))
        letter_counts = np.zeros((len(counts), len(counts)))
        for word in split_words(text):
            letter_counts[path_scores < path_scores.max() - 12] = letter_counts[
                path_scores.argmax()
            ]
            letter_counts += np.eye(len(counts)) * len(word)
            path_scores = np.maximum(path_scores, path_scores.max() - 12) + score_word(
                word
            )
        return (
            list(counts)[letter_counts[path_scores.argmax()].argmax()]
            if letter_counts.any()
            else "und"
        )

    actual = {
        row.doc_id: row for row in queries.document_languages(spark, corpus).collect()
    }
    mismatched_ids = [
        r["doc_id"]
        for r in rows
        if predict_language(r["text"]) != actual[r["doc_id"]].lang_pred
    ]
    # Hashing and rounding should only change low-confidence predictions.
    assert len(mismatched_ids) < len(rows) / 100 and all(
        actual[key].score < 0.7 for key in mismatched_ids
    )
