"""Detect benchmark contamination in training documents.

Benchmark items are stored in a BM25 index of word trigrams, ignoring case and punctuation. Each
document passage queries the index, with enough surrounding context to contain an entire leak.
Retrieved candidates are then verified by their question and answer overlap. Each item's threshold
is a lower bound on the score of any leak of that item, so retrieval has no false negatives, while
boilerplate shared by many items does not retrieve any of them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundshift.functions.sql import aggregate, let
from groundshift.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from groundshift.llm.batches import (
    WorkerSingleton,
    map_texts,
    temp_column_name,
    slice_batches,
    sanitize_text,
)
from groundshift.llm.wand import ImpactIndex
from groundshift.llm.words import LetterSplitter, hash_ngrams, hash_words
from groundshift.workspace import checkpoint_to_parquet

TERM_WORDS = 3

# Passages are sliding windows twice as long as the stride, so any 64-word span fits within one.
PASSAGE_STRIDE = 64
PASSAGE_TERMS = 2 * PASSAGE_STRIDE

# The index is broadcast one shard at a time. A shard of this size takes about 32 MB.
TERMS_PER_SHARD = 1_000_000

_K1, _B = 1.2, 0.75
_ROUNDING_MARGIN = 1e-6


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for flagging a benchmark item as leaked.

    An item is leaked if a passage and its context match at least ``min_overlap`` of the question's
    or the answer's words and at least ``min_words`` in total (every word, for shorter items), or
    if they match ``verbatim_words`` consecutive words of the item.
    """

    min_overlap: float = 0.5
    min_words: int = 10
    verbatim_words: int = 13


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text``, returning ``item_id``, ``question`` and ``answer``.

    The answer is the text after the last question mark, falling back to the last sentence if there
    is more than one.
    """
    text = sanitize_text()
    prefixes = (
        F.regexp_extract(text, rf"(?s)^.*{end}\s(?=\s*\S)", 0)
        for end in (r"\?", "[.!]")
    )
    question = F.coalesce(*(F.nullif(prefix, F.lit("")) for prefix in prefixes), text)
    answer = F.substr(text, F.length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def _terms(splitter: LetterSplitter, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened trigram hashes of all texts and the offsets that delimit each text."""
    tokens = splitter(texts)
    term_counts = np.maximum(np.diff(tokens.bounds) - TERM_WORDS + 1, 0)
    ngrams = hash_ngrams(hash_words(tokens.words), TERM_WORDS)
    return ngrams[concat_ranges(tokens.bounds[:-1], term_counts)], sizes_to_offsets(
        term_counts
    )


def _analyse_items(items: DataFrame) -> DataFrame:
    """Tokenize and deduplicate items, returning key, id, ``terms`` and question word count."""
    splitter = WorkerSingleton(
        items.sparkSession, lambda: LetterSplitter(keep_digits=True)
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            terms, offsets = _terms(splitter.get(), batch["text"])
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "terms": to_list_array(terms.view(np.int64), offsets),
                    "question_words": np.diff(splitter.get()(batch["question"]).bounds),
                }
            )

    texts = items.select(
        F.col("item_id").cast("long"),
        sanitize_text("question").alias("question"),
        F.concat_ws(" ", sanitize_text("question"), sanitize_text("answer")).alias(
            "text"
        ),
    )
    tokenized = texts.mapInArrow(
        tokenize, "item_id long, terms array<long>, question_words long"
    )
    return (
        tokenized.filter("size(terms) > 0")
        .distinct()
        .withColumn("item", F.xxhash64("*"))
    )


def _score_lower_bound(rules: LeakRules) -> str:
    """Build SQL for a lower bound on a leak's score, from the item's ordered term ``costs``.

    Each matched word contributes at least its share of the lowest-cost term that contains it.
    """

    def array_sum(values: str) -> str:
        return f"aggregate({values}, 0D, (total, value) -> total + value)"

    def min_cost(part: str, other_part: str) -> str:
        remaining = (
            f"sort_array(concat(slice(part, needed + 1, size(part)), {other_part}))"
        )
        cheapest = f"slice(part, 1, needed), slice({remaining}, 1, greatest(in_all - needed, 0))"
        return let(
            f"if(size(part) > 0, {array_sum(f'concat({cheapest})')}, NULL)",
            part=f"sort_array({part})",
            needed=f"int(ceil(size(part) * {rules.min_overlap}D - {_ROUNDING_MARGIN}D))",
            in_all=str(rules.min_words),
        )

    term_costs = ", ".join(
        f"get(costs, word - {offset})" for offset in range(TERM_WORDS)
    )
    positions = f"sequence(0, size(costs) + {TERM_WORDS - 2})"
    word_costs = f"transform({positions}, word -> least({term_costs}) / {TERM_WORDS})"
    parts = (
        "slice(words, 1, question_words)",
        "slice(words, question_words + 1, size(words))",
    )
    span = max(rules.verbatim_words - TERM_WORDS + 1, 1)
    span_cost = f"if(n + {span} <= size(costs), {array_sum(f'slice(costs, n + 1, {span})')}, NULL)"
    verbatim = f"array_min(transform(costs, (cost, n) -> {span_cost}))"
    return let(
        f"least({min_cost(*parts)}, {min_cost(*parts[::-1])}, {verbatim})",
        words=word_costs,
    )


def _with_thresholds(
    items: DataFrame, postings: DataFrame, rules: LeakRules
) -> DataFrame:
    """Add each item's ``threshold``, dividing a term's impact evenly among its occurrences."""
    occurrences = items.selectExpr("item", "posexplode(terms) AS (place, term)")
    agg_exprs = {
        "costs": "sort_array(collect_list(struct(place, impact / tf AS cost))).cost"
    }
    costs = aggregate(occurrences.join(postings, ["item", "term"]), ["item"], agg_exprs)
    threshold = F.expr(_score_lower_bound(rules)) * (1 - _ROUNDING_MARGIN)
    return items.join(costs, "item").withColumn("threshold", threshold).drop("costs")


def _build_postings(items: DataFrame, n_items: int, mean_terms: float) -> DataFrame:
    """Compute the BM25 weight per ``item`` and ``term``, normalized by the item's self-score."""
    occurrences = items.selectExpr(
        "item", "size(terms) AS size", "explode(terms) AS term"
    )
    term_freqs = occurrences.groupBy("item", "size", "term").agg(
        F.count("*").alias("tf")
    )
    doc_freqs = checkpoint_to_parquet(
        term_freqs.groupBy("term").agg(F.count("*").alias("df"))
    )
    idf = F.log(1 + (n_items - F.col("df") + 0.5) / (F.col("df") + 0.5))
    length_norm = _K1 * (1 - _B + _B * F.col("size") / mean_terms)
    weight = idf * F.col("tf") * (_K1 + 1) / (F.col("tf") + length_norm)
    self_score = F.sum(weight).over(Window.partitionBy("item"))
    impact = weight / self_score * F.greatest(F.col("size") / PASSAGE_STRIDE, F.lit(1))
    return term_freqs.join(doc_freqs, "term").select(
        "item", "term", "tf", impact.alias("impact")
    )


class _LeakFinder:
    """Searches texts for the benchmark items in one index shard.

    A leak can extend beyond a passage by up to the item's length. Items are therefore indexed by
    context size (length rounded up to a power of two), and each index is queried with that much
    surrounding context.
    """

    def __init__(self, items: pa.Table, postings: pa.Table, rules: LeakRules):
        items = items.sort_by("item")
        self._ids = items["item_id"].combine_chunks()
        self._terms = items["terms"].combine_chunks()
        self._question_words = items["question_words"].to_numpy()
        self._thresholds, sizes = items["threshold"].to_numpy(), np.diff(
            self._terms.offsets
        )
        item_idx = np.searchsorted(
            items["item"].to_numpy(), postings["item"].to_numpy()
        )
        terms = postings["term"].to_numpy().view(np.uint64)
        # Normalize impacts by each item's threshold so that a single search covers all items.
        impacts = postings["impact"].to_numpy() / self._thresholds[item_idx]
        contexts = 2 ** np.ceil(np.log2(sizes[item_idx].clip(PASSAGE_STRIDE))).astype(
            np.int64
        )
        self._indexes = {
            context: ImpactIndex(
                *(col[contexts == context] for col in (terms, item_idx, impacts))
            )
            for context in np.unique(contexts).tolist()
        }
        self._rules = rules
        self._splitter = LetterSplitter(keep_digits=True)

    def _retrieve(
        self, terms: np.ndarray, bounds: np.ndarray, context: int
    ) -> Iterator[tuple]:
        """Yield (score, document index, item index, passage starts) for hits meeting the threshold.

        Passages that start in the same block of ``context`` terms share a single query.
        """
        index = self._indexes[context]
        counts = -(-np.diff(bounds) // context)
        docs = parent_indices(counts)
        offsets = concat_ranges(0, counts) * context
        starts = bounds[docs] + np.maximum(offsets - context, 0)
        ends = np.minimum(
            bounds[docs] + offsets + 2 * context + PASSAGE_STRIDE, bounds[docs + 1]
        )
        positions, entries = index.look_up(terms)
        lo = np.searchsorted(positions, starts)
        hi = np.searchsorted(positions, ends)
        # Vectorize WAND's initial upper-bound check across passages, since most have no pivot.
        cum_peaks = np.append(0, np.cumsum(np.minimum(index.peaks[entries], 1)))
        for i in np.flatnonzero(cum_peaks[hi] - cum_peaks[lo] >= 1 - _ROUNDING_MARGIN):
            doc, start = int(docs[i]), int(offsets[i])
            stop = min(start + context, bounds[doc + 1] - bounds[doc])
            for item, score in index.search(entries[lo[i] : hi[i]], 1):
                yield score * self._thresholds[item], doc, item, range(
                    start, stop, PASSAGE_STRIDE
                )

    def _verify(
        self, item: int, doc_terms: np.ndarray, first: int, last: int
    ) -> tuple | None:
        """Return the question and answer overlap around the passages, or None if not a leak."""
        item_terms = self._terms[item].values.to_numpy().view(np.uint64)
        rules = self._rules
        window = doc_terms[
            max(first - len(item_terms), 0) : last + PASSAGE_TERMS + len(item_terms)
        ]
        term_matches = np.isin(item_terms, window)
        word_matches = np.convolve(term_matches, np.ones(TERM_WORDS)) > 0
        parts = np.split(word_matches, [self._question_words[item]])
        overlaps = tuple(part.sum() / max(len(part), 1) for part in parts)
        has_min_words = word_matches.sum() >= min(rules.min_words, len(word_matches))
        is_verbatim = (
            b"\1" * (rules.verbatim_words - TERM_WORDS + 1) in term_matches.tobytes()
        )
        is_leak = is_verbatim or (has_min_words and max(overlaps) >= rules.min_overlap)
        return overlaps if is_leak else None

    def _leak(self, item: int, doc_terms: np.ndarray, starts: range) -> tuple | None:
        """Return the highest overlaps of any single passage that leaks the item, or None."""
        if len(starts) > 1 and not self._verify(item, doc_terms, starts[0], starts[-1]):
            return None
        leaks = (self._verify(item, doc_terms, start, start) for start in starts)
        return max(filter(None, leaks), key=sum, default=None)

    def __call__(self, texts: pa.Array) -> pa.Array:
        (terms, bounds), best_leaks = _terms(self._splitter, texts), {}
        hits = (
            hit
            for context in self._indexes
            for hit in self._retrieve(terms, bounds, context)
        )
        for score, doc, item, starts in hits:
            if overlaps := self._leak(
                item, terms[bounds[doc] : bounds[doc + 1]], starts
            ):
                candidates = best_leaks.get((doc, item), (0, 0, 0)), (score, *overlaps)
                best_leaks[doc, item] = max(
                    candidates, key=lambda x: (x[1] + x[2], x[0])
                )
        best_leaks = dict(sorted(best_leaks.items()))
        docs, items = np.array(list(best_leaks), np.int64).reshape(-1, 2).T
        score, question, answer = (
            np.array(list(best_leaks.values()), np.float64).reshape(-1, 3).T
        )
        leaks = to_struct_array(
            item_id=self._ids.take(items),
            score=score,
            question_overlap=question,
            answer_overlap=answer,
        )
        return to_list_array(
            leaks, sizes_to_offsets(np.bincount(docs, minlength=len(texts)))
        )


_LEAKS_SCHEMA = """array<struct<item_id: long, score: double,
    question_overlap: double, answer_overlap: double>>"""


def _shard_count(items: DataFrame, n_terms: int, terms_per_shard: int) -> int:
    """Choose a shard count so each shard, minus its longest item, fits ``terms_per_shard``."""
    n_shards = -(-n_terms // terms_per_shard)
    load = F.expr("sum(size(terms)) - max(size(terms))")
    while n_shards > 1:
        shard_loads = items.groupBy(F.pmod("item", F.lit(n_shards))).agg(
            load.alias("load")
        )
        if shard_loads.filter(F.col("load") > terms_per_shard).isEmpty():
            break
        n_shards += -(-n_shards // 4)
    return n_shards


def _find_shard_leaks(
    items: DataFrame, postings: DataFrame, rules: LeakRules
) -> Column:
    shard = items.toArrow(), postings.toArrow()
    return map_texts(
        WorkerSingleton(items.sparkSession, lambda: _LeakFinder(*shard, rules)),
        _LEAKS_SCHEMA,
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    output_col: str = "leaks",
    terms_per_shard: int = TERMS_PER_SHARD,
) -> DataFrame:
    """Add or replace ``output_col`` with all items leaked in ``text``, sorted by ``item_id``.

    ``items`` must have ``item_id``, ``question`` and ``answer``. Each leak contains the item's id,
    best ``score``, ``question_overlap`` and ``answer_overlap`` (0 for an empty question or answer).
    Term statistics are computed over all items. The index is split into shards of up to
    ``terms_per_shard`` terms, each requiring one shuffle-free scan of the documents. Sharding does
    not affect the result. With multiple shards, only the leaks are checkpointed, and they are
    joined back to the documents at the end.

    Null texts, questions and answers are treated as empty. Texts and items shorter than three words
    never match. Duplicate items count once, but identical items with different ids are all
    reported. All input rows are preserved, including duplicates. An empty ``items`` yields no
    leaks, and an empty ``docs`` yields no rows.
    """
    tokenized = checkpoint_to_parquet(_analyse_items(items))
    n_items, n_terms = tokenized.agg(F.count("*"), F.sum(F.size("terms"))).first()
    no_leaks = F.array().cast(_LEAKS_SCHEMA)
    if not n_items:
        return docs.withColumn(output_col, no_leaks)
    postings = checkpoint_to_parquet(
        _build_postings(tokenized, n_items, n_terms / n_items)
    )
    n_shards = _shard_count(tokenized, n_terms, terms_per_shard)

    def search_shard(shard: int) -> Column:
        shard_items, shard_postings = (
            df.filter(f"pmod(item, {n_shards}) = {shard}")
            for df in (tokenized, postings)
        )
        return _find_shard_leaks(
            _with_thresholds(shard_items, shard_postings, rules),
            shard_postings.drop("tf"),
            rules,
        )

    if n_shards == 1:
        return docs.withColumn(output_col, F.sort_array(search_shard(0)))
    join_key = temp_column_name()
    leaks_col = temp_column_name()
    keyed = docs.withColumn(
        join_key, F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    )
    shard_leaks = (
        checkpoint_to_parquet(keyed.select(join_key, F.explode(search_shard(i))))
        for i in range(n_shards)
    )
    doc_leaks = (
        reduce(DataFrame.union, shard_leaks)
        .groupBy(join_key)
        .agg(F.collect_set("col").alias(leaks_col))
    )
    joined = keyed.join(checkpoint_to_parquet(doc_leaks), join_key, "left")
    return joined.withColumn(
        output_col, F.coalesce(F.sort_array(leaks_col), no_leaks)
    ).drop(join_key, leaks_col)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop documents in which ``find_leaks`` detects a leak, leaving other rows unchanged."""
    leaks_col = temp_column_name()
    return (
        find_leaks(docs, items, rules, leaks_col)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )
