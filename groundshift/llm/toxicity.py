"""Toxicity classification using a support vector machine (SVM) with a subsequence string kernel.

A sentence is scored by its most toxic window, so the SVM is trained on labelled sentences as bags
of windows (Andrews et al., "Support vector machines for multiple-instance learning", 2002). Windows
span spaces and gaps, as do the kernel's subsequences, which are also robust to inserted letters.
A logistic layer converts the margins of a whole text into a probability.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundshift.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    run_start_mask,
)
from groundshift.llm.batches import WorkerSingleton, map_texts, sanitize_text
from groundshift.llm.string_kernel import (
    KernelClassifier,
    Landmarks,
    SubstringPrefilter,
    fit_kernel_classifier,
)
from groundshift.llm.toxic_sentences import (
    MAX_CUES,
    SENTENCES_PER_TEXT,
    select_non_toxic_sentences,
    find_cues,
    join_windows,
    select_toxic_sentences,
    iter_multiword_windows,
)
from groundshift.llm.words import LetterSplitter, WordsWithOffsets, WordCache
from groundshift.workspace import checkpoint_to_parquet

TEXTS_PER_CLASS = 3000
SENTENCES_PER_CLASS = 6000
NUM_LANDMARKS = 512
TOXICITY_THRESHOLD = 0.5

_MARGIN_COST = 2.0
_TRAINING_PASSES = 3
_PASSAGE_WORDS = 256
_SUMMARY_SIZE = 4


@dataclass(frozen=True)
class ToxicityModel:
    """The window classifier, if one could be trained, and the weights of the summary features."""

    machine: KernelClassifier | None
    summary_weights: np.ndarray


class _MarginSummarizer:
    """Computes summary features per text: an intercept, the top two margins and toxic density."""

    def __init__(self, classifier: KernelClassifier | None):
        def compute_margins(words: pa.Array) -> pa.Array:
            values = (
                classifier.margins(words) if classifier else np.full(len(words), -1)
            )
            return pa.array(np.clip(values, -1, 1).astype(np.float32))

        self._split = LetterSplitter()
        self._margins = WordCache(compute_margins)
        self._screen = SubstringPrefilter(classifier) if classifier else None

    def _by_word(self, split: WordsWithOffsets) -> np.ndarray:
        """Return the highest margin of each word or any multiword window starting at it.

        A window counts only if its margin is positive and above those of its first and last words.
        """
        word_margins = self._margins(split.words).to_numpy()
        if self._screen is None:
            return word_margins
        max_margins = word_margins.copy()
        may_be_toxic = self._screen.over(
            split.letters, sizes_to_offsets(split.ends - split.starts)
        )
        for starts, n_words in iter_multiword_windows(split):
            starts = starts[may_be_toxic(starts, starts + n_words)]
            margins = self._margins(
                join_windows(split.words, starts, n_words)
            ).to_numpy()
            is_higher = margins > np.maximum(
                max_margins[starts], word_margins[starts + n_words - 1]
            ).clip(0)
            max_margins[starts[is_higher]] = margins[is_higher]
        return max_margins

    def __call__(self, texts: pa.Array) -> np.ndarray:
        split = self._split(texts)
        word_margins = self._by_word(split)
        top_margins = _top_two_margins(word_margins, split.bounds)
        density = np.tanh(100 * _peak_density(word_margins, split.bounds))
        return np.column_stack([np.ones(len(texts)), *(top_margins + 1), 2 * density])


def _top_two_margins(margins: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    candidates = np.flatnonzero(margins > -1)
    counts = np.diff(np.searchsorted(candidates, offsets))
    margins = margins[candidates]
    ranked = np.append(
        margins[np.lexsort((-margins, parent_indices(counts)))], [-1, -1]
    )
    return np.array(
        [
            np.where(counts > n, ranked[sizes_to_offsets(counts)[:-1] + n], -1)
            for n in (0, 1)
        ]
    )


def _peak_density(margins: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the positive margin per word in each text's most toxic passage.

    Measuring a single passage keeps long texts from diluting the score.
    """
    hits = np.flatnonzero(margins > 0)
    text_idx = np.searchsorted(offsets, hits, "right") - 1
    passage_ends = np.searchsorted(
        hits, np.minimum(hits + _PASSAGE_WORDS, offsets[text_idx + 1])
    )
    scaled_cumsum = sizes_to_offsets((1000 * margins[hits]).astype(np.int64))
    peaks = np.zeros(len(offsets) - 1)
    np.maximum.at(
        peaks, text_idx, (scaled_cumsum[passage_ends] - scaled_cumsum[:-1]) / 1000
    )
    return peaks / np.clip(np.diff(offsets), 1, _PASSAGE_WORDS)


def _augment_with_insertions(word_counts: Counter) -> Counter:
    """Insert "_" at each interior position of each word, splitting its count among the variants."""
    variants = Counter()
    for word, count in word_counts.items():
        for position in range(1, len(word)):
            variants[f"{word[:position]}_{word[position:]}"] = count / (len(word) - 1)
    return variants


def _extract_windows(sentences: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Return all words followed by all bigrams, along with the sentence index of each."""
    word_lists = sentences["words"].combine_chunks()
    words = word_lists.flatten()
    sentence_idx = parent_indices(word_lists.value_lengths().to_numpy())
    starts = np.flatnonzero(sentence_idx[:-1] == sentence_idx[1:])
    return pa.concat_arrays([words, join_windows(words, starts, 2)]), np.append(
        sentence_idx, sentence_idx[starts]
    )


def _fit_on_sentences(
    sample: DataFrame, toxic: pa.Table, max_sentences: int, n_landmarks: int
) -> KernelClassifier:
    """Fit iteratively on the top window of each toxic sentence and the windows of non-toxic ones.

    Non-toxic bigrams are numerous, so each pass adds only the hard negatives: those with the
    largest margin violations in the previous pass.
    """
    witnesses = Counter(toxic["lead"].to_pylist())
    top_witnesses = pa.array(
        [window for window, _ in witnesses.most_common(n_landmarks // 2)]
    )
    non_toxic = select_non_toxic_sentences(
        sample, Landmarks(top_witnesses), max_sentences
    )
    negatives = Counter(pc.list_flatten(non_toxic["words"]).to_pylist())
    negative_windows, negative_counts = pc.value_counts(
        _extract_windows(non_toxic)[0]
    ).flatten()
    (candidates, sentence_idx), hard_negatives = (
        _extract_windows(toxic),
        negative_windows[:0],
    )
    is_bigram = np.arange(len(candidates)) >= len(pc.list_flatten(toxic["words"]))
    for _ in range(_TRAINING_PASSES):
        landmark_sources = [
            top_witnesses,
            hard_negatives[: n_landmarks // 8],
            non_toxic["lead"].combine_chunks(),
        ]
        landmarks = Landmarks(
            pc.unique(pa.concat_arrays(landmark_sources))[:n_landmarks]
        )
        positives = witnesses + _augment_with_insertions(
            Counter(dict(witnesses.most_common(n_landmarks)))
        )
        counts = np.array([*positives.values(), *negatives.values()])
        labels = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
        costs = _MARGIN_COST * np.minimum(counts, np.sqrt(counts))
        classifier = fit_kernel_classifier(
            landmarks, pa.array([*positives, *negatives]), labels, costs
        )

        # A bigram becomes its sentence's witness only if it outscores every word by a full margin.
        order = np.lexsort((is_bigram - classifier.margins(candidates), sentence_idx))
        witnesses = Counter(
            candidates.take(order[run_start_mask(np.sort(sentence_idx))]).to_pylist()
        )
        margins = classifier.margins(negative_windows)
        hardest_idx = np.argsort(-margins, kind="stable")[
            : min(max_sentences, np.sum(margins > -1))
        ]
        hard_negatives = negative_windows.take(hardest_idx)
        negatives |= Counter(
            dict(
                zip(
                    hard_negatives.to_pylist(),
                    negative_counts.take(hardest_idx).to_pylist(),
                )
            )
        )
    return classifier


def _predict_probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh((features * weights).sum(axis=1) / 2)


def _calibrate(
    sample: DataFrame, classifier: KernelClassifier | None, class_counts: dict
) -> np.ndarray:
    """Fit logistic regression on the summary features, weighted to the pre-sampling class sizes."""

    def build_featurizer():
        summarize = _MarginSummarizer(classifier)
        return lambda texts: to_list_array(
            summarize(texts).ravel(), np.arange(len(texts) + 1) * _SUMMARY_SIZE
        )

    features_col = map_texts(
        WorkerSingleton(sample.sparkSession, build_featurizer), "array<double>"
    )
    rows = sorted(sample.select("toxic", features_col).collect())
    toxic = np.array([row[0] for row in rows])
    features = np.array([row[1] for row in rows])
    sample_counts = Counter(toxic.tolist())
    sample_weights = np.array(
        [class_counts[label] / sample_counts[label] for label in toxic.tolist()]
    )
    sample_weights /= sample_weights.mean()
    weights = np.zeros(_SUMMARY_SIZE)
    ridge = np.diag([0.01, 1, 1, 1])
    for _ in range(50):
        probs = _predict_probabilities(features, weights)
        gradient = features.T @ (sample_weights * (probs - toxic)) + ridge @ weights
        hessian = features.T * (sample_weights * probs * (1 - probs)) @ features + ridge
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, per_class: int
) -> tuple[DataFrame, dict]:
    """Return up to ``per_class`` (``toxic``, ``text``) rows per label, and the full class counts.

    Documents are sampled by id, so the corpus is scanned but its texts are not shuffled.
    """
    valid_labels = labels.filter("toxic IS NOT NULL").select(
        "doc_id", F.col("toxic").cast("boolean")
    )
    valid_labels = checkpoint_to_parquet(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    toxic, non_toxic = (
        valid_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(per_class)
        for label in (True, False)
    )
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    sample = texts.join(F.broadcast(toxic.union(non_toxic)), "doc_id").select(
        "toxic", "text"
    )
    return sample, dict(valid_labels.groupBy("toxic").count().collect())


def _drop_near_duplicates(texts: DataFrame) -> DataFrame:
    """Keep one text per label and bigram MinHash so that words in duplicates do not become cues."""
    min_hash = (
        "array_min(transform(words, (word, n) -> xxhash64(word, get(words, n + 1))))"
    )
    split = texts.withColumn("words", F.split(F.lower("text"), r"\s+"))
    return split.groupBy("toxic", F.expr(min_hash)).agg(F.min("text").alias("text"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_class: int = TEXTS_PER_CLASS,
    sentences_per_class: int = SENTENCES_PER_CLASS,
    n_landmarks: int = NUM_LANDMARKS,
    max_cues: int = MAX_CUES,
    sentences_per_text: int = SENTENCES_PER_TEXT,
) -> ToxicityModel:
    """Train on the sentences or longer texts in ``docs`` that have a ``toxic`` label in ``labels``.

    Training reads at most ``texts_per_class`` full texts per label and collects at most
    ``sentences_per_class`` sentences of bounded length from them. Toxic sentences are selected with
    the top ``max_cues`` cues, at most ``sentences_per_text`` per text. The kernel is approximated
    with ``n_landmarks`` windows: up to half are toxic and the rest are similar non-toxic ones.

    Null labels and labels with no matching document are ignored, and texts are deduplicated. Unless
    both classes are present, every text gets the same score, which is low unless all labels are
    toxic.
    """
    labelled, class_counts = _sample_labelled_texts(docs, labels, texts_per_class)
    if len(class_counts) < 2:
        return ToxicityModel(
            None, np.eye(_SUMMARY_SIZE)[0] * (3 if True in class_counts else -3)
        )
    n_partitions = docs.sparkSession.sparkContext.defaultParallelism
    sample = checkpoint_to_parquet(
        _drop_near_duplicates(labelled)
        .select("toxic", "text")
        .repartition(n_partitions)
    )
    cues = find_cues(sample, max_cues)
    toxic = select_toxic_sentences(
        sample, cues, sentences_per_class, sentences_per_text
    )
    classifier = (
        _fit_on_sentences(sample, toxic, sentences_per_class, n_landmarks)
        if toxic
        else None
    )
    return ToxicityModel(classifier, _calibrate(sample, classifier, class_counts))


def _score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    def build_scorer():
        summarize = _MarginSummarizer(model.machine)
        return lambda texts: pa.array(
            _predict_probabilities(summarize(texts), model.summary_weights)
        )

    return map_texts(WorkerSingleton(docs.sparkSession, build_scorer), "double")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, the probability that the full ``text`` is toxic, without a shuffle.

    A text that is null, empty or has no letters scores the same as one with only benign words.
    Identical texts get identical scores. All rows are kept, including duplicates, and empty input
    produces empty output.
    """
    return docs.withColumn("score", _score_column(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose ``score_toxicity`` score is below ``threshold``, unchanged."""
    return docs.filter(_score_column(docs, model) < threshold)
