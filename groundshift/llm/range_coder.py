"""An adaptive, context-mixing range coder for one block of token ids.

The block is split into lanes of consecutive ids. Each lane has its own coder, and all lanes advance
in lockstep and share one model, so each step takes a few vectorized operations regardless of the
lane count. The model is reset for every block.
"""

import numpy as np

from groundshift.llm.arrays import sizes_to_offsets

MAX_VOCAB_SIZE = 1 << 21

_IDS_PER_LANE = 512
_WEIGHT_BITS = 8
_PAIR_SLOTS = 1 << 17
_PAIR_MULTIPLIER = 40_503
_WEIGHT_UPDATE_INTERVAL = 4
_RECOUNT_STEPS = (1, 4, 16, 64, 256)

_WORD_BITS = 32
_WORD = 1 << _WORD_BITS
_FULL_RANGE = (1 << 64) - 1


class _SuccessorTable:
    """Tracks the likely next id for each context, with a saturating confidence counter (0-3)."""

    def __init__(self, n_contexts: int):
        self._entries = np.zeros(n_contexts, np.int32)

    def predict(self, contexts: np.ndarray) -> None:
        self._contexts, self._held = contexts, self._entries.take(contexts)
        self.ids, self.confidence = self._held >> 2, self._held & 3

    def learn(self, ids: np.ndarray) -> None:
        """Increment confidence on a hit. On a miss, decrement it, or replace the id if it is 0."""
        after_hit = self._held + (self.confidence < 3)
        after_miss = np.where(self.confidence > 0, self._held - 1, ids << 2)
        self._entries[self._contexts] = np.where(ids == self.ids, after_hit, after_miss)


class _MixtureModel:
    """Models each lane's next-id distribution as integer frequencies out of ``2 ** total_bits``.

    The distribution is a weighted sum of the observed frequencies (order 0) and the predictions
    from the previous id (order 1) and previous two ids (order 2). Each pair of confidence values
    has its own weights, which adapt to how much each order contributed to predicting observed ids.
    """

    def __init__(self, n_lanes: int, vocab_size: int):
        self._frequency_bits = min(vocab_size.bit_length() + 4, 22)
        self.total_bits = self._frequency_bits + _WEIGHT_BITS
        self._orders = _SuccessorTable(vocab_size), _SuccessorTable(_PAIR_SLOTS)
        self._counts = np.zeros(vocab_size, np.int64)
        self._uncounted = [np.zeros(1, np.intp)]
        self._credit = np.repeat([[8.0], [1.0], [1.0]], 16, axis=1)
        self._last = np.zeros(n_lanes, np.intp)
        self._step = 0
        self._recount()
        self._reweigh()
        self._predict(self._last)

    def _recount(self) -> None:
        self._counts += np.bincount(
            np.concatenate(self._uncounted), minlength=len(self._counts)
        )
        freq_budget = (1 << self._frequency_bits) - len(self._counts)
        self._frequencies = (
            1 + self._counts * freq_budget // self._counts.sum()
        ).astype(np.int32)
        self._below = sizes_to_offsets(self._frequencies).astype(np.int32)
        self._uncounted, self._id_of_share = [], None

    def _reweigh(self) -> None:
        total_weight = 1 << _WEIGHT_BITS
        context_weights = (
            (total_weight - 1) * self._credit[1:] / self._credit.sum(axis=0)
        ).astype(np.int32)
        order0_weight = total_weight - context_weights[0] - context_weights[1]
        self._weights_by_state = order0_weight, *(
            context_weights << self._frequency_bits
        )

    def _predict(self, ids: np.ndarray) -> None:
        order1, order2 = self._orders
        order1.predict(ids)
        order2.predict((self._last * _PAIR_MULTIPLIER + ids) & (_PAIR_SLOTS - 1))
        self._last, self._states = ids, (
            order1.confidence * 4 + order2.confidence
        ).astype(np.intp)
        self._weights = [
            weights.take(self._states) for weights in self._weights_by_state
        ]

    def find(self, cum_freqs: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each lane's cumulative frequency."""
        if self._id_of_share is None:
            ids = np.arange(len(self._counts), dtype=np.int32)
            self._id_of_share = np.repeat(ids, self._frequencies)
        scale, weight1, weight2 = self._weights
        pred1, pred2 = (order.ids for order in self._orders)
        offset1 = (
            cum_freqs - scale * self._below.take(pred1) - (pred1 > pred2) * weight2
        )
        offset2 = (
            cum_freqs - scale * self._below.take(pred2) - (pred2 >= pred1) * weight1
        )
        cum_freqs = cum_freqs - np.minimum(np.maximum(offset1, 0), weight1)
        cum_freqs = cum_freqs - np.minimum(np.maximum(offset2, 0), weight2)
        return self._id_of_share.take((cum_freqs / scale).astype(np.intp))

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each id's current interval, and update the model."""
        indices, (scale, *context_weights) = ids.astype(np.intp), self._weights
        start = scale * self._below.take(indices)
        freqs = [scale * self._frequencies.take(indices)]
        for order, weight in zip(self._orders, context_weights):
            start += (ids > order.ids) * weight
            freqs.append((ids == order.ids) * weight)
            order.learn(ids)
        size = freqs[0] + freqs[1] + freqs[2]

        self._step += 1
        self._uncounted.append(indices)
        if self._step in _RECOUNT_STEPS:
            self._recount()
        if self._step % _WEIGHT_UPDATE_INTERVAL == 0:
            contributions = [
                np.bincount(self._states, freq / size, minlength=16) for freq in freqs
            ]
            self._credit = self._credit * 0.9375 + contributions
            self._reweigh()
        self._predict(indices)
        return start.astype(np.uint64), size.astype(np.uint64)


def _lane_shape(n_tokens: int) -> tuple[int, int]:
    """Return the number of lanes and the number of steps per lane."""
    n_lanes = max(1, -(-n_tokens // _IDS_PER_LANE))
    return n_lanes, -(-n_tokens // n_lanes)


def compress(ids: np.ndarray, vocab_size: int) -> bytes:
    """Range-encode ``ids``, which must be in ``[0, vocab_size)``."""
    if (
        vocab_size > MAX_VOCAB_SIZE
        or ids.min(initial=0) < 0
        or ids.max(initial=0) >= vocab_size
    ):
        raise ValueError(
            f"Token ids must lie in a vocabulary of at most {MAX_VOCAB_SIZE}"
        )
    n_lanes, n_steps = _lane_shape(len(ids))
    padded = np.pad(ids.astype(np.int32, copy=False), (0, n_lanes * n_steps - len(ids)))
    model = _MixtureModel(n_lanes, vocab_size)
    low = np.zeros(n_lanes, np.uint64)
    width = np.full(n_lanes, _FULL_RANGE, np.uint64)
    carry = np.zeros(n_lanes, bool)
    # Word n of a lane is at index n * n_lanes + lane, with a flag for a carry into word n - 1.
    words = np.zeros((n_steps + 2) * n_lanes, np.uint32)
    carries = np.zeros((n_steps + 2) * n_lanes, bool)
    cursors = np.arange(n_lanes)
    write_order = [np.arange(-2 * n_lanes, 0)]
    for step_ids in np.ascontiguousarray(padded.reshape(n_lanes, n_steps).T):
        start, size = model.advance(step_ids)
        unit = width >> model.total_bits
        offset, width = unit * start, unit * size
        low += offset
        carry |= low < offset
        renorm_lanes = np.flatnonzero(width < _WORD)
        positions = cursors[renorm_lanes]
        renorm_low = low[renorm_lanes]
        words[positions], carries[positions] = (
            renorm_low >> _WORD_BITS,
            carry[renorm_lanes],
        )
        low[renorm_lanes], carry[renorm_lanes], cursors[renorm_lanes] = (
            renorm_low << _WORD_BITS,
            False,
            positions + n_lanes,
        )
        width[renorm_lanes] <<= _WORD_BITS
        write_order.append(positions)
    words[cursors], carries[cursors] = low >> _WORD_BITS, carry
    words[cursors + n_lanes] = low & (_WORD - 1)

    carry_positions = np.flatnonzero(carries) - n_lanes
    while len(carry_positions):
        words[carry_positions] += 1
        carry_positions = carry_positions[words[carry_positions] == 0] - n_lanes
    # The decoder reads two words ahead of the encoder, so store the words in its read order.
    return words[np.concatenate(write_order) + 2 * n_lanes].astype("<u4").tobytes()


def decompress(data: bytes, n_tokens: int, vocab_size: int) -> np.ndarray:
    """Decode ``n_tokens`` ids from ``data`` produced by ``compress``."""
    n_lanes, n_steps = _lane_shape(n_tokens)
    words = np.frombuffer(data, "<u4").astype(np.uint64)
    model = _MixtureModel(n_lanes, vocab_size)
    value = words[:n_lanes] << _WORD_BITS | words[n_lanes : 2 * n_lanes]
    width = np.full(n_lanes, _FULL_RANGE, np.uint64)
    cursor = 2 * n_lanes
    ids = np.empty((n_steps, n_lanes), np.int32)
    for step in range(n_steps):
        unit = width >> model.total_bits
        ids[step] = model.find((value // unit).astype(np.int32))
        start, size = model.advance(ids[step])
        value -= unit * start
        width = unit * size
        renorm_lanes = np.flatnonzero(width < _WORD)
        value[renorm_lanes] = (
            value[renorm_lanes] << _WORD_BITS
            | words[cursor : cursor + len(renorm_lanes)]
        )
        width[renorm_lanes] <<= _WORD_BITS
        cursor += len(renorm_lanes)
    return ids.T.ravel()[:n_tokens]
