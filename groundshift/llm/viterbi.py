"""Batched Viterbi decoding with a constant penalty for every label transition."""

import numpy as np

_LANE_STEPS = 64


def _viterbi_step(
    scores: np.ndarray, is_continuation: np.ndarray, state: np.ndarray, penalty: int
) -> np.ndarray:
    deficits = np.empty(scores.shape, scores.dtype)
    for step, step_scores in enumerate(np.ascontiguousarray(scores)):
        state = np.maximum(state, -penalty) * is_continuation[step] + step_scores
        state = np.subtract(state, state.max(axis=0), out=deficits[step])
    return deficits


def _compute_score_deficits(
    scores: np.ndarray, is_continuation: np.ndarray, penalty: int
) -> np.ndarray:
    """Return each label's best path score relative to the overall best, at each position.

    Positions are split into lanes that are processed in parallel, each from a guessed initial
    state. A lane is recomputed until its initial state matches the previous lane's final state. The
    effect of the initial state decays quickly, so this usually converges in two passes.
    """
    n_positions, n_labels = scores.shape
    padding = -n_positions % _LANE_STEPS
    scores = np.pad(scores, [(0, padding), (0, 0)]).reshape(-1, _LANE_STEPS, n_labels)
    scores, is_continuation = scores.transpose(1, 2, 0), np.pad(
        is_continuation, (0, padding)
    )
    is_continuation = is_continuation.reshape(-1, _LANE_STEPS).T
    initial_states = np.zeros(scores.shape[1:], scores.dtype)
    deficits = _viterbi_step(scores, is_continuation, initial_states, penalty)
    while True:
        final_states = np.maximum(deficits[-1, :, :-1], -penalty)
        stale = np.flatnonzero((final_states != initial_states[:, 1:]).any(axis=0)) + 1
        if not len(stale):
            return deficits.transpose(2, 0, 1).reshape(-1, n_labels)[:n_positions]
        initial_states[:, 1:] = final_states
        lanes = (
            values.take(stale, axis=-1)
            for values in (scores, is_continuation, initial_states)
        )
        deficits[..., stale] = _viterbi_step(*lanes, penalty)


def decode_best_spans(
    scores: np.ndarray, offsets: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and label of each span on the best paths, ordered by position.

    ``scores`` is an integer matrix with one row per position and one column per label. ``offsets``
    delimits the sequences. Ties are broken by continuing the span, then by the lower label.
    """
    non_empty = np.diff(offsets) > 0
    seq_starts = offsets[:-1][non_empty]
    ends = offsets[1:][non_empty]
    is_continuation = np.ones(len(scores), bool)
    is_continuation[seq_starts] = False
    deficits = _compute_score_deficits(scores, is_continuation, penalty)

    is_span_start = (np.roll(deficits, 1, axis=0) < -penalty) | ~is_continuation[
        :, None
    ]
    span_starts = np.maximum.accumulate(
        is_span_start.T * np.arange(len(scores), dtype=np.int32), axis=1
    )
    labels = np.full(len(scores), -1)
    while len(ends):
        best_labels = deficits[ends - 1].argmax(axis=1)
        starts = span_starts[best_labels, ends - 1]
        labels[starts] = best_labels
        ends = starts[starts > seq_starts]
        seq_starts = seq_starts[starts > seq_starts]
    starts = np.flatnonzero(labels >= 0)
    return starts, labels[starts]
