"""Derive labelled sentences for the toxicity classifier from document-level labels.

Every sentence of a non-toxic text is non-toxic. From a toxic text, only sentences that contain a
cue are selected. A cue is a word prefix or bigram that is far more frequent in toxic texts than in
non-toxic ones. A single-sentence text therefore keeps its own label.

Sentences are scanned in windows: each word, each bigram, and each span of a word spelled with gaps
(``w-or.d``, ``w o r d``). A window contains only the letters, with separators removed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundshift.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from groundshift.llm.batches import WorkerSingleton, slice_batches
from groundshift.llm.string_kernel import Landmarks
from groundshift.llm.words import LetterSplitter, WordsWithOffsets, WordCache
from groundshift.workspace import checkpoint_to_parquet

MAX_CUES = 50_000
SENTENCES_PER_TEXT = 5

# Longer sentences are split into multiple training examples.
MAX_SENTENCE_WORDS = 32

# A window starts at every fragment of a gapped run, however long the run is, and stops growing once
# it has at least this many letters.
GAPPED_WINDOW_LETTERS = 24

_SENTENCE_ENDS = [ord(char) for char in ".!?\n。！？"]
_MIN_PREFIX_LENGTH = 2
_CUE_LENGTHS = (_MIN_PREFIX_LENGTH, 3, 4, 5, 6, 8)
_MIN_CUE_LIFT = 5
_CLEARING_TEXTS = 3
_SENTENCE_SCHEMA = "words array<string>, lead string, rating double"

# Log-likelihood ratio at which a cue is significant, even among thousands of candidates.
_STRONG_EVIDENCE_THRESHOLD = 7.0

# Words within a text are not independent, so cap their evidence. Word forms can make a cue
# significant, but document frequency determines its rank.
_MAX_FORM_EVIDENCE = 3 * _STRONG_EVIDENCE_THRESHOLD


def _has_next_word(split: WordsWithOffsets) -> np.ndarray:
    """Return a mask of the words that are followed by another word in the same sentence."""
    mask = ~np.isin(split.following, _SENTENCE_ENDS)
    mask[split.bounds[split.bounds > 0] - 1] = False
    return mask


def join_windows(
    words: pa.Array, starts: np.ndarray, n_words: int, separator: str = ""
) -> pa.Array:
    """Concatenate ``n_words`` consecutive words from each index in ``starts``."""
    return pc.binary_join_element_wise(
        *(words.take(starts + n) for n in range(n_words)), separator
    )


def iter_multiword_windows(split: WordsWithOffsets) -> Iterator[tuple[np.ndarray, int]]:
    """Yield ``(start word indices, word count)`` for windows of two words, then three and so on."""
    sizes = split.ends - split.starts
    gaps = np.roll(split.starts, -1) - split.ends
    punctuated = (gaps <= 1) & (split.following > ord(" "))
    gapped = punctuated | ((gaps <= 3) & (sizes == 1) & (np.roll(sizes, -1) == 1))
    gapped[split.bounds[split.bounds > 0] - 1] = False
    yield np.flatnonzero(gapped | _has_next_word(split)), 2
    starts = np.flatnonzero(gapped)
    letter_offsets = sizes_to_offsets(sizes)
    for n_words in range(2, GAPPED_WINDOW_LETTERS):
        below_limit = (
            letter_offsets[starts + n_words] - letter_offsets[starts]
            < GAPPED_WINDOW_LETTERS
        )
        starts = starts[below_limit & gapped[starts + n_words - 1]]
        if len(starts):
            yield starts, n_words + 1


def _score_sentences(
    split: WordsWithOffsets,
    word_scores: np.ndarray,
    bigram_scores: np.ndarray | float = -np.inf,
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return each sentence's ``words``, top-scoring window (``lead``) and top score (``rating``).

    Also returns each sentence's text index. Bigram scores are indexed by the bigram's first word.
    """
    is_start = np.append(True, ~_has_next_word(split))
    is_start = (
        concat_ranges(0, np.diff(np.flatnonzero(is_start))) % MAX_SENTENCE_WORDS == 0
    )
    best_scores = np.maximum(word_scores, bigram_scores).astype(np.float64)
    starts = np.flatnonzero(is_start)
    lead_starts = np.lexsort((-best_scores, np.cumsum(is_start)))[starts]
    lead_sizes = 1 + (best_scores > word_scores)[lead_starts]
    lead = pc.binary_join(
        to_list_array(
            split.words.take(concat_ranges(lead_starts, lead_sizes)),
            sizes_to_offsets(lead_sizes),
        ),
        "",
    )
    words = to_list_array(split.words, np.append(starts, len(is_start)))
    scored = pa.record_batch(
        {"words": words, "lead": lead, "rating": best_scores[lead_starts]}
    )
    return scored, parent_indices(np.diff(split.bounds))[is_start]


def _word_prefixes(words: pa.Array) -> Iterator[pa.Array]:
    terminated = pc.binary_join_element_wise(words, " ", "")
    return (pc.utf8_slice_codeunits(terminated, 0, length) for length in _CUE_LENGTHS)


def _count_prefixes(split: WordsWithOffsets, toxic: np.ndarray) -> pa.RecordBatch:
    """Count the ``texts`` containing each word prefix and their distinct matching word ``forms``.

    ``peak`` is the maximum number of forms in any single toxic text.
    """
    words = pc.dictionary_encode(split.words)
    text_by_word = parent_indices(np.diff(split.bounds))
    word_keys = np.sort(
        words.indices.to_numpy().astype(np.int64) * len(toxic) + text_by_word
    )
    word_idx, text_idx = np.divmod(word_keys[run_start_mask(word_keys)], len(toxic))
    cues = pc.dictionary_encode(pa.concat_arrays(_word_prefixes(words.dictionary)))
    prefix_idx = (
        cues.indices.to_numpy()
        .astype(np.int64)
        .reshape(len(_CUE_LENGTHS), -1)[:, word_idx]
    )
    # Deduplicate, since a short word yields the same prefix at several lengths.
    is_distinct = np.diff(prefix_idx, axis=0, prepend=-1) != 0
    prefix_keys, forms = np.unique(
        (prefix_idx * len(toxic) + text_idx)[is_distinct], return_counts=True
    )
    cue_idx, text_idx = np.divmod(prefix_keys, len(toxic))
    group_starts = np.flatnonzero(run_start_mask(cue_idx))
    is_toxic = toxic[text_idx].astype(np.int64)
    return pa.record_batch(
        {
            "cue": cues.dictionary,
            "texts": np.bincount(cue_idx),
            "toxic_texts": np.add.reduceat(is_toxic, group_starts),
            "forms": np.add.reduceat(forms, group_starts),
            "toxic_forms": np.add.reduceat(forms * is_toxic, group_starts),
            "peak": np.maximum.reduceat(forms * is_toxic, group_starts),
        }
    )


def _count_bigrams(split: WordsWithOffsets, toxic: np.ndarray) -> pa.RecordBatch:
    """Count texts per bigram, with the same schema as ``_count_prefixes`` and zero form counts."""
    starts = np.flatnonzero(_has_next_word(split))
    bigrams = pc.dictionary_encode(join_windows(split.words, starts, 2, " "))
    text_by_bigram = parent_indices(np.diff(split.bounds))[starts]
    bigram_keys = np.sort(
        bigrams.indices.to_numpy().astype(np.int64) * len(toxic) + text_by_bigram
    )
    bigram_idx, text_idx = np.divmod(
        bigram_keys[run_start_mask(bigram_keys)], len(toxic)
    )
    text_counts = np.bincount(bigram_idx)
    counts = {
        "texts": text_counts,
        "toxic_texts": np.bincount(
            bigram_idx[toxic[text_idx]], minlength=len(text_counts)
        ),
    }
    form_counts = dict.fromkeys(
        ["forms", "toxic_forms", "peak"], np.zeros_like(text_counts)
    )
    return pa.record_batch({"cue": bigrams.dictionary, **counts, **form_counts})


def _log_likelihood_ratio(count_col: str, base_rate: Column) -> Column:
    """Return the log-likelihood ratio of the toxic rate in ``count_col`` against ``base_rate``.

    The result is 0 unless the observed rate is far above ``base_rate``.
    """
    hits = F.col(f"toxic_{count_col}")
    total = F.col(count_col)
    ratio = sum(
        F.coalesce(
            observed * F.log(F.try_divide(observed, total * expected_rate)), F.lit(0.0)
        )
        for observed, expected_rate in (
            (hits, base_rate),
            (total - hits, 1 - base_rate),
        )
    )
    return F.when(
        hits * (1 - base_rate) > _MIN_CUE_LIFT * (total - hits) * base_rate, ratio
    ).otherwise(0)


def find_cues(sample: DataFrame, limit: int = MAX_CUES) -> pa.Table:
    """Return the top ``limit`` ``cue``s of the ``toxic`` texts with their ``evidence`` scores.

    A cue is scored by its document frequency or by the number of distinct word forms it prefixes.
    The latter detects an inflected insult from only a few texts. Its baseline is all words with the
    same first two letters, which controls for text length and language. Each toxic text's
    contribution is capped at the sum of all others, so one text alone cannot create a cue this way.
    Bigrams are so numerous that only their evidence above the threshold for a word counts.

    Up to ``limit`` more prefixes are appended with an evidence of -1. These are the ones that
    non-toxic texts show to be benign, such as "los " among the words sharing a prefix with "loser".
    """
    splitter = WorkerSingleton(sample.sparkSession, LetterSplitter)

    def count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            split = splitter.get()(batch["text"])
            toxic = np.asarray(batch["toxic"])
            yield from (_count_prefixes(split, toxic), _count_bigrams(split, toxic))

    sum_cols = ("texts", "toxic_texts", "forms", "toxic_forms")
    schema = "cue string, texts long, toxic_texts long, forms long, toxic_forms long, peak long"
    counts = checkpoint_to_parquet(
        sample.mapInArrow(count_cues, schema)
        .groupBy("cue")
        .agg(
            *(F.sum(name).alias(name) for name in sum_cols), F.max("peak").alias("peak")
        )
        .filter("toxic_texts > 0")
    )
    baselines = counts.filter(F.length("cue") == _MIN_PREFIX_LENGTH).selectExpr(
        "cue AS opening", "toxic_forms / forms AS usual_share"
    )
    base_rate = F.lit(
        sample.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    )
    form_evidence = F.least(
        _log_likelihood_ratio("forms", F.greatest(base_rate, "usual_share")),
        F.lit(_MAX_FORM_EVIDENCE),
    )
    evidence = F.greatest(_log_likelihood_ratio("texts", base_rate), form_evidence)
    excess = F.expr("greatest(2 * peak - toxic_forms, 0)")
    is_bigram = F.col("cue").rlike(" .")
    scored = (
        counts.withColumns(
            {name: F.col(name) - excess for name in ("forms", "toxic_forms")}
        )
        .withColumn("opening", F.substring("cue", 1, _MIN_PREFIX_LENGTH))
        .join(checkpoint_to_parquet(baselines), "opening")
        .withColumn(
            "evidence",
            evidence - F.when(is_bigram, _STRONG_EVIDENCE_THRESHOLD).otherwise(0),
        )
    )
    top_cues = (
        scored.filter("evidence > 0").orderBy(F.desc("evidence"), "cue").limit(limit)
    )
    benign = scored.filter(f"evidence = 0 AND texts - toxic_texts >= {_CLEARING_TEXTS}")
    top_benign = (
        benign.orderBy(F.desc("texts"), "cue").limit(limit).select("cue", F.lit(-1.0))
    )
    return top_cues.select("cue", "evidence").union(top_benign).toArrow()


def _sample_by_hash(sentences: DataFrame, limit: int) -> pa.Table:
    distinct = sentences.select("words", "lead").distinct()
    return distinct.orderBy(F.xxhash64("words", "lead")).limit(limit).toArrow()


def select_toxic_sentences(
    sample: DataFrame,
    cues: pa.Table,
    limit: int,
    max_per_text: int = SENTENCES_PER_TEXT,
) -> pa.Table:
    """Select up to ``limit`` sentences with strong cues, at most ``max_per_text`` per toxic text.

    Each row has the sentence's ``words`` and its ``lead``, the window with the strongest cue.
    """
    cue_strings = cues["cue"].combine_chunks()
    evidence = np.append(cues["evidence"].to_numpy(), 0)
    threshold = min(_STRONG_EVIDENCE_THRESHOLD, evidence.max() / 2)

    def max_cue_evidence(words: pa.Array) -> pa.Array:
        best_scores = np.zeros(len(words))
        for prefixes in _word_prefixes(words):
            prefix_scores = evidence[
                pc.index_in(prefixes, cue_strings).fill_null(-1).to_numpy()
            ]
            best_scores = np.where(
                prefix_scores < 0, 0, np.maximum(best_scores, prefix_scores)
            )
        return pa.array(best_scores)

    worker_state = WorkerSingleton(
        sample.sparkSession, lambda: (LetterSplitter(), WordCache(max_cue_evidence))
    )

    def select_sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            splitter, score_words = worker_state.get()
            split = splitter(batch["text"])
            starts = np.flatnonzero(_has_next_word(split))
            bigram_scores = np.zeros(len(split.words))
            cue_idx = pc.index_in(
                join_windows(split.words, starts, 2, " "), cue_strings
            ).fill_null(-1)
            bigram_scores[starts] = evidence[cue_idx.to_numpy()]
            sentences, text_idx = _score_sentences(
                split, score_words(split.words).to_numpy(), bigram_scores
            )
            order = np.lexsort((-sentences["rating"].to_numpy(), text_idx))
            scores = sentences["rating"].to_numpy()[order]
            rank = concat_ranges(0, np.bincount(text_idx))
            text_max_scores = scores[np.arange(len(order)) - rank]
            is_strong = (scores > threshold) & (scores >= text_max_scores / 3)
            yield sentences.take(order[is_strong & (rank < max_per_text)])

    return _sample_by_hash(
        sample.filter("toxic").mapInArrow(select_sentences, _SENTENCE_SCHEMA), limit
    )


def select_non_toxic_sentences(
    sample: DataFrame, toxic_landmarks: Landmarks, limit: int
) -> pa.Table:
    """Select up to ``limit`` non-toxic sentences, half sampled by hash and half as hard negatives.

    ``lead`` is the word most similar to any of ``toxic_landmarks``. The hard negatives are the
    sentences with the most similar leads.
    """

    def compute_similarity(words: pa.Array) -> pa.Array:
        return pa.array(toxic_landmarks.closeness(words))

    worker_state = WorkerSingleton(
        sample.sparkSession, lambda: (LetterSplitter(), WordCache(compute_similarity))
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            splitter, score_words = worker_state.get()
            split = splitter(batch["text"])
            yield _score_sentences(split, score_words(split.words).to_numpy())[0]

    scored = checkpoint_to_parquet(
        sample.filter("NOT toxic").mapInArrow(score_partition, _SENTENCE_SCHEMA)
    )
    hard_negatives = (
        scored.groupBy("lead")
        .agg(F.min("words").alias("words"), F.max("rating").alias("rating"))
        .orderBy(F.desc("rating"), "lead")
        .limit(limit // 2)
        .select("words", "lead")
    )
    return pa.concat_tables(
        [hard_negatives.toArrow(), _sample_by_hash(scored, limit // 2)]
    )
