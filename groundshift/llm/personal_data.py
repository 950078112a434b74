"""Pseudonymize personal data (PII) with surrogates that are consistent across a corpus.

Documents without PII are not shuffled. The rest are staged in a scratch directory that is deleted
after they are rewritten. Entities and their candidate surrogates are represented as keyed digests,
and collisions between them are resolved in Spark. The rewrite step then only needs a lookup for
entities whose first candidate was rejected.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundshift.llm.arrays import to_struct_array
from groundshift.llm.batches import (
    temp_column_name,
    compute_slices,
    slice_batches,
    sanitize_text,
)
from groundshift.llm.entities import STRUCTURED_PREFILTER, Mention, find_mentions
from groundshift.llm.person_names import NAME_PREFILTER
from groundshift.llm.surrogates import (
    NUM_CANDIDATES,
    SurrogateGenerator,
    match_original_format,
)
from groundshift.operators.skew import join_salted
from groundshift.workspace import Scratch, checkpoint_to_parquet

_SPANS_TYPE = pa.list_(
    pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])
)
_RESULT_SCHEMA = "struct<text: string, surrogates: array<struct<start: long, end: long, kind: string>>>"


def _iter_texts_with_mentions(
    texts: pa.Array,
) -> Iterator[tuple[int, str, list[Mention]]]:
    """Yield the row index, text and mentions of each text that contains PII."""
    structured_mask, name_mask = (
        pc.match_substring_regex(texts, p)
        for p in (STRUCTURED_PREFILTER, NAME_PREFILTER)
    )
    for row_idx in np.flatnonzero(pc.or_(structured_mask, name_mask)).tolist():
        text = texts[row_idx].as_py()
        if mentions := find_mentions(text, with_names=name_mask[row_idx].as_py()):
            yield row_idx, text, mentions


def _has_mentions(texts: pa.Array) -> pa.Array:
    mask = np.zeros(len(texts), bool)
    mask[[row_idx for row_idx, *_ in _iter_texts_with_mentions(texts)]] = True
    return pa.array(mask)


def _entities_by_row(texts: DataFrame, generator: SurrogateGenerator) -> DataFrame:
    """Return the digests of each distinct ``entity`` and its candidate surrogates per ``row``."""

    def compute_digests(kind: str, value: str) -> dict:
        candidates = (
            generator.candidate(kind, value, attempt)
            for attempt in range(NUM_CANDIDATES)
        )
        return {
            "entity": generator.digest(kind, value),
            "candidates": [
                generator.digest(kind, candidate) for candidate in candidates
            ],
        }

    def detect_entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows = [
                {"row": batch["row"][row_idx].as_py(), **compute_digests(kind, value)}
                for row_idx, _, mentions in _iter_texts_with_mentions(batch["text"])
                for kind, value in dict.fromkeys((m.kind, m.value) for m in mentions)
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    return texts.mapInArrow(
        detect_entities, "row long, entity long, candidates array<long>"
    )


def resolve_collisions(entities: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign each ``entity`` a unique surrogate and return its ``candidates`` index as ``attempt``.

    A candidate is rejected if it matches a real entity in the corpus or is already assigned. When
    several entities propose the same unused candidate in one attempt, the lowest ``entity`` wins.
    """
    pending = scratch.store(entities.select("entity", "candidates").distinct())
    reserved = pending.select(F.col("entity").alias("surrogate"))
    assignments = []
    for attempt in range(NUM_CANDIDATES):
        proposals = pending.select(
            "entity", F.col("candidates")[attempt].alias("surrogate")
        )
        unique_proposals = proposals.groupBy("surrogate").agg(
            F.min("entity").alias("entity")
        )
        accepted = scratch.store(
            unique_proposals.join(reserved, "surrogate", "left_anti")
        )
        assignments.append(accepted.select("entity", F.lit(attempt).alias("attempt")))
        reserved = reserved.union(accepted.select("surrogate"))
        pending = scratch.store(pending.join(accepted, "entity", "left_anti"))
        if pending.isEmpty():
            return reduce(DataFrame.union, assignments)
    raise RuntimeError(
        f"{pending.count()} entities found no free surrogate; try another key"
    )


def _replace_mentions(
    text: str,
    mentions: list[Mention],
    generator: SurrogateGenerator,
    attempts: dict[int, int],
) -> tuple[str, list[tuple]]:
    """Replace mentions with surrogates and return the new text and the surrogate spans in it."""
    parts, spans, last_end, shift = [], [], 0, 0
    for start, end, kind, value in mentions:
        attempt = attempts.get(generator.digest(kind, value), 0) if attempts else 0
        surrogate = match_original_format(
            generator.candidate(kind, value, attempt), text[start:end], kind
        )
        parts += text[last_end:start], surrogate
        spans.append((start + shift, start + shift + len(surrogate), kind))
        last_end = end
        shift = shift + len(surrogate) - (end - start)
    return "".join([*parts, text[last_end:]]), spans


def _pseudonymize_column(generator: SurrogateGenerator, attempts: Column) -> Column:
    """Return a struct of the pseudonymized ``text`` and ``surrogates`` for documents with PII."""

    @F.arrow_udf(_RESULT_SCHEMA)
    def pseudonymize(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch_texts, batch_attempts in batches:
            for chunk in compute_slices(batch_texts):
                texts = [None] * (chunk.stop - chunk.start)
                spans = [[]] * (chunk.stop - chunk.start)
                for row_idx, text, mentions in _iter_texts_with_mentions(
                    batch_texts[chunk]
                ):
                    retries = dict(batch_attempts[chunk.start + row_idx].as_py() or ())
                    texts[row_idx], spans[row_idx] = _replace_mentions(
                        text, mentions, generator, retries
                    )
                new_texts = pa.array(texts, pa.string())
                yield to_struct_array(
                    text=new_texts, surrogates=pa.array(spans, _SPANS_TYPE)
                )

    return pseudonymize(sanitize_text(), attempts)


def _get_retry_attempts(entities: DataFrame, scratch: Scratch) -> DataFrame:
    """Return an entity-to-attempt map per ``row`` for entities whose first candidate collided."""
    retried = scratch.store(resolve_collisions(entities, scratch).filter("attempt > 0"))
    entity_counts = scratch.store(
        entities.groupBy("entity").agg(F.count("*").alias("rows"))
    )
    attempts = F.map_from_entries(F.collect_set(F.struct("entity", "attempt"))).alias(
        "attempts"
    )
    retried_rows = join_salted(entities, retried, "entity", entity_counts)
    return scratch.store(retried_rows.groupBy("row").agg(attempts))


def replace_personal_data(
    docs: DataFrame, key: bytes, output: str = "surrogates"
) -> DataFrame:
    """Pseudonymize each ``text`` in full, and add or replace ``output`` with the surrogate spans.

    Detects the entity types in ``entities.PATTERNS`` and the words of person names. Every mention
    of an entity maps to the same surrogate, regardless of spacing or case. Surrogates are unique
    per entity and never equal a value detected anywhere in the corpus. Keep ``key`` secret.

    Texts without PII, including null and empty ones, pass through unchanged and are not shuffled.
    All rows, including duplicates, are preserved with their other columns. Empty input gives empty
    output. Raises ``RuntimeError`` rather than merging two entities if one runs out of candidates.
    """
    generator = SurrogateGenerator(key)
    row_id_col = temp_column_name()
    attempts_col = temp_column_name()
    has_pii = F.arrow_udf(_has_mentions, "boolean")(sanitize_text())
    with Scratch(docs.sparkSession) as scratch:
        with_row_ids = docs.filter(has_pii).withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
        pii_docs = scratch.store(with_row_ids)
        texts = pii_docs.select(
            F.col(row_id_col).alias("row"), sanitize_text().alias("text")
        )
        retries = _get_retry_attempts(
            scratch.store(_entities_by_row(texts, generator)), scratch
        )
        result = _pseudonymize_column(generator, F.col(attempts_col))
        updates = {"text": result["text"], output: result["surrogates"]}
        joined = pii_docs.join(
            retries.toDF(row_id_col, attempts_col), row_id_col, "left"
        )
        rewritten = checkpoint_to_parquet(
            joined.withColumns(updates).drop(row_id_col, attempts_col)
        )
    empty_spans = F.array().cast(rewritten.schema[output].dataType)
    return docs.filter(~has_pii).withColumn(output, empty_spans).union(rewritten)
