"""Language identification for texts that may mix languages.

Each word's script determines its candidate languages, which are scored on the word's character
n-grams. Viterbi decoding with a language-switch penalty then segments the text into
single-language spans.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundshift.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    to_struct_array,
    parent_indices,
    segment_sum,
)
from groundshift.llm.batches import (
    SLICE_BYTES,
    WorkerSingleton,
    expand_struct,
    map_texts,
    slice_batches,
    sanitize_text,
)
from groundshift.llm.sampling import stratified_sample
from groundshift.llm.scripts import SCRIPTS
from groundshift.llm.viterbi import decode_best_spans
from groundshift.llm.words import LetterSplitter, WordCache, spaced_code_points

UNDETERMINED = "und"
MAX_LANGUAGES = 256
DOCS_PER_LANGUAGE = 5000
SWITCH_PENALTY = 12.0

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
_MIN_SCRIPT_SHARE = 0.02
_UNSEEN_NGRAM_PROBABILITY = 1e-7

# Word scores are quantized to 1/16 nat. The per-word margin between languages is capped at 8 nats.
_STEPS_PER_NAT = 16
_MAX_WORD_NATS = 8
_EXCLUDED_SCORE = -(1 << 20)

_RESULT_SCHEMA = """struct<lang_pred: string, score: double,
    spans: array<struct<start: long, end: long, lang: string, confidence: double>>>"""


@dataclass(frozen=True)
class LanguageProfiles:
    """Fitted model parameters, with one column per language, most frequent language first."""

    languages: list[str]
    gram_scores: np.ndarray
    uses_script: np.ndarray


def _hash_ngrams(
    code_points: np.ndarray, word_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, yield every n-gram's word index and hash bucket, including boundaries."""
    hashes = np.zeros(len(code_points), np.uint64)
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        last = code_points[length - 1 :] if length > 1 else code_points[:-1]
        hashes = (hashes[: len(last)] + last) * GOLDEN_GAMMA
        in_word = word_ids[: len(last)] == word_ids[max(length - 2, 0) :][: len(last)]
        yield word_ids[: len(last)][in_word], (
            hashes[in_word] >> 64 - _BUCKET_BITS
        ).astype(np.intp)


def _feature_counts(splitter: LetterSplitter, texts: pa.Array) -> np.ndarray:
    """Return n-gram counts per hash bucket, followed by word counts per script."""
    words, counts = pc.value_counts(splitter(texts).words).flatten()
    counts, (code_points, word_ids) = counts.to_numpy(), spaced_code_points(words)
    ngrams = sum(
        np.bincount(buckets, counts[ids], _BUCKETS)
        for ids, buckets in _hash_ngrams(code_points, word_ids)
    )
    scripts = np.bincount(splitter.first_scripts(code_points), counts, len(SCRIPTS))
    return np.concatenate([ngrams, scripts]).astype(np.int64)


def _count_features(sample: DataFrame) -> DataFrame:
    """Compute partial counts per ``lang`` and ``feature``."""
    splitter = WorkerSingleton(sample.sparkSession, LetterSplitter)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                counts = _feature_counts(splitter.get(), texts)
                nonzero = np.flatnonzero(counts)
                langs = pa.repeat(lang, len(nonzero))
                yield pa.record_batch(
                    {"lang": langs, "feature": nonzero, "count": counts[nonzero]}
                )

    by_language = sample.sortWithinPartitions("lang")
    return by_language.mapInArrow(
        count_partition, "lang string, feature long, count long"
    )


def fit_languages(
    docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE
) -> LanguageProfiles:
    """Fit profiles on ``text`` and ``lang``, using up to ``docs_per_language`` full texts each.

    Rows without a language or text are ignored, and duplicates count once. If no rows remain, the
    only language is ``und``. To bound the model size, more than ``MAX_LANGUAGES`` languages raise
    a ``ValueError``.
    """
    texts = docs.select("lang", sanitize_text().alias("text"))
    labelled = texts.filter("lang IS NOT NULL AND text != ''")
    text_counts = labelled.groupBy("lang").agg(
        F.count_distinct(F.xxhash64("text")).alias("texts")
    )
    by_frequency = text_counts.orderBy(F.desc("texts"), "lang")
    lang_counts = dict(by_frequency.take(MAX_LANGUAGES + 1))
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    languages = list(lang_counts) or [UNDETERMINED]
    counts = np.zeros((_BUCKETS + len(SCRIPTS), len(languages)), np.float32)
    if lang_counts:
        sample = stratified_sample(labelled, "lang", lang_counts, docs_per_language)
        lang_idx = F.array_position(F.lit(languages), F.col("lang")) - 1
        totals = (
            _count_features(sample)
            .groupBy("feature", lang_idx)
            .agg(F.sum("count"))
            .toArrow()
        )
        feature, language, total = (values.to_numpy() for values in totals.columns)
        counts[feature, language] = total
    ngrams, scripts = (
        part / part.sum(axis=0).clip(1) for part in np.split(counts, [_BUCKETS])
    )
    ngram_scores = np.log(ngrams + _UNSEEN_NGRAM_PROBABILITY)
    return LanguageProfiles(languages, ngram_scores, scripts >= _MIN_SCRIPT_SHARE)


class _LanguageIdentifier:
    def __init__(self, profiles: LanguageProfiles, switch_penalty: float):
        self._profiles = profiles
        self._penalty = round(switch_penalty * _STEPS_PER_NAT)
        self._names = pa.array(profiles.languages)
        self._split = LetterSplitter()
        self._word_scores = WordCache(self._score_words)

    def _score_words(self, words: pa.Array) -> pa.Array:
        code_points, word_ids = spaced_code_points(words)
        log_probs = np.zeros((len(words), len(self._names)), np.float32)
        for ids, buckets in _hash_ngrams(code_points, word_ids):
            offsets = np.searchsorted(ids, np.arange(len(words) + 1))
            log_probs += segment_sum(
                self._profiles.gram_scores.take(buckets, axis=0), offsets
            )
        eligible = self._profiles.uses_script[self._split.first_scripts(code_points)]
        best = log_probs.max(
            axis=1, keepdims=True, where=eligible, initial=log_probs.min()
        )
        steps = (
            np.maximum((log_probs - best) / _MAX_NGRAM_LENGTH, -_MAX_WORD_NATS)
            * _STEPS_PER_NAT
        )
        scores = np.where(eligible, steps, _EXCLUDED_SCORE) * eligible.any(
            axis=1, keepdims=True
        )
        return pa.FixedSizeListArray.from_arrays(
            scores.astype(np.int32).ravel(), len(self._names)
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        tokens = self._split(texts)
        scores = (
            self._word_scores(tokens.words)
            .flatten()
            .to_numpy()
            .reshape(-1, len(self._names))
        )
        starts, labels = decode_best_spans(scores, tokens.bounds, self._penalty)
        word_offsets = np.append(starts, len(scores))
        span_offsets = np.searchsorted(starts, tokens.bounds)

        log_probs = segment_sum(scores, word_offsets) / _STEPS_PER_NAT
        odds = np.exp(log_probs - log_probs.max(axis=1, keepdims=True))
        confidence = odds[np.arange(len(labels)), labels] / odds.sum(axis=1)
        n_letters = segment_sum(tokens.ends - tokens.starts, word_offsets)
        support = np.zeros((len(texts), len(self._names)))
        np.add.at(
            support,
            (parent_indices(np.diff(span_offsets)), labels),
            n_letters * confidence,
        )
        top_share = support.max(axis=1) / np.maximum(
            segment_sum(n_letters, span_offsets), 1
        )

        has_letter = pa.array(
            [any(map(str.isalpha, text)) for text in texts.to_pylist()]
        )
        language = self._names.take(support.argmax(axis=1))
        spans = to_struct_array(
            start=tokens.starts[starts],
            end=tokens.ends[word_offsets[1:] - 1],
            lang=self._names.take(labels),
            confidence=confidence,
        )
        return to_struct_array(
            lang_pred=pc.if_else(has_letter, language, UNDETERMINED),
            score=pc.if_else(has_letter, np.minimum(top_share, 1), 0.0),
            spans=to_list_array(spans, span_offsets),
        )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` using only the full ``text``, without a shuffle.

    Spans cover code points ``[start, end)``, and each language switch costs ``switch_penalty``
    nats. ``lang_pred`` is the language with the highest letter count, weighted by span confidence,
    and ``score`` is that weighted count divided by the total letter count. Ties, and texts in a
    script that no language uses, resolve to the most frequent language.

    Null texts and texts without letters get ``und`` with score 0. All rows, including duplicates,
    are preserved with their other columns; existing columns with the output names are overwritten.
    Empty input returns an empty DataFrame.
    """
    identifier = WorkerSingleton(
        docs.sparkSession, lambda: _LanguageIdentifier(profiles, switch_penalty)
    )
    slice_bytes = SLICE_BYTES // -(-len(profiles.languages) // 16)
    return expand_struct(docs, map_texts(identifier, _RESULT_SCHEMA, slice_bytes))
