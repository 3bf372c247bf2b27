"""Online logistic context mixing over the bits of a text (Mahoney, "Adaptive Weighing of Context Models", 2005).

Each predictor conditions on a different number of preceding bytes, plus the preceding bits of the current byte. It
hashes that context to look up how often a 0 and a 1 followed it in the corpus. A mixer sums the predictors' log odds,
with one set of weights per bit position and class of preceding byte. Every text starts from the same weights, which
are updated by a gradient step after each block of bytes is scored. A text's score therefore depends only on the corpus
counts and the text itself, and is the length of a decodable code.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyband.llm.words import SPACE, TokenizedTexts, sizes_to_offsets

# Longer texts are processed in chunks of this size, with weights carried over between chunks.
STRETCH_BYTES = 2**19

# The preceding byte selects the weight set: a space, a UTF-8 multi-byte lead byte, or any other byte.
GATES = 3
_GATE_OF_BYTE = np.select(
    [np.arange(256) == SPACE, np.arange(256) >= 0xC0], [1, 2]
).astype(np.uint8)

# Cap prediction confidence so that no bit costs more than 15 bits to encode.
_MOST_CERTAIN = 1 - 2**-14

_INPUT_UNIT = 0.1
_LANES_IN_CACHE = 32
_GRAMS_IN_CACHE = 2**12
_GRAMS_REMEMBERED = 2**19
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_PLACES = np.arange(8, 0, -1, dtype=np.uint64)


@dataclass(frozen=True)
class MixerSettings:
    """Mixer hyperparameters. `orders` are context lengths in bytes, and weights are updated every `block_bytes`.

    Each predictor uses the next lower order's estimate as its prior, weighted as `prior_weight` observations.
    """

    orders: Sequence[int] = (1, 2, 3, 4)
    prior_weight: float = 2.0
    block_bytes: int = 128
    learning_rate: float = 0.0015

    def __post_init__(self):
        if not self.orders or list(self.orders) != sorted(
            set(self.orders) & set(range(1, 7))
        ):
            raise ValueError("Orders must ascend and lie between 1 and 6")
        if self.prior_weight <= 0 or self.block_bytes < 1:
            raise ValueError(
                "The prior's weight and the size of a block must be positive"
            )

    def first_weights(self) -> np.ndarray:
        """Return normalized initial weights, giving each order four times the weight of the next lower one."""
        weights = 4.0 ** np.arange(len(self.orders))
        return (weights / weights.sum()).astype(np.float32)

    def prediction_type(self) -> np.dtype:
        """Return the dtype for an n-gram and its mixer inputs: log odds per predictor and bit, quantized to int8."""
        return np.dtype([("gram", "<u8"), ("inputs", "i1", 8 * len(self.orders))])


def _low_bytes_mask(count: int) -> np.uint64:
    return np.uint64(256**count - 1)


def iter_gram_chunks(
    tokenized: TokenizedTexts, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the n-grams in the next chunk of every unfinished text, with those texts' indices and start offsets.

    An n-gram packs a byte and the `order` bytes before it into one integer. Texts are left-padded with zeros.
    """
    padded = np.concatenate([np.zeros(7, np.uint8), tokenized.stream])
    windows = np.ndarray(len(tokenized.stream), ">u8", padded, strides=(1,))
    lengths = np.diff(tokenized.byte_bounds)
    for offset in range(0, lengths.max(), STRETCH_BYTES):
        text_idx = np.flatnonzero(lengths > offset)
        sizes = np.minimum(lengths[text_idx] - offset, STRETCH_BYTES)
        chunks = [
            windows[start : start + size]
            for start, size in zip(tokenized.byte_bounds[text_idx] + offset, sizes)
        ]
        grams = np.concatenate(chunks, dtype="<u8")
        starts = sizes_to_offsets(sizes)[:-1]
        grams &= _low_bytes_mask(order + 1)
        for position in range(offset, order):
            grams[starts[sizes > position] + position] &= _low_bytes_mask(position + 1)
        yield grams, text_idx, starts


def bit_contexts(grams: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the contexts and values of the eight bits in each n-gram's last byte.

    A context is a 56-bit hash of the preceding bytes followed by the bit prefix, so an n-gram's contexts sort together.
    """
    grams = grams[:, None]
    byte_mask = _low_bytes_mask(1)
    hashed = grams & _low_bytes_mask(order + 1) & ~byte_mask | np.uint64(order)
    for multiplier in _MULTIPLIERS:
        hashed = (hashed ^ hashed >> np.uint64(29)) * multiplier
    prefix = (grams & byte_mask | np.uint64(256)) >> _PLACES
    return (hashed & ~byte_mask | prefix).view(np.int64), (
        grams >> _PLACES - np.uint64(1) & np.uint64(1)
    ).astype(bool)


class BitPredictors:
    """One predictor per order, backed by sorted tables of `context`, `zeros` and `ones` with disjoint contexts."""

    def __init__(self, settings: MixerSettings, *tables: pa.Table):
        self.settings = settings
        self._tables = [
            [column.to_numpy() for column in table.columns]
            for table in tables
            if len(table)
        ]

    def _counts(self, contexts: np.ndarray) -> np.ndarray:
        counts = np.zeros((2, *contexts.shape), np.float32)
        for keys, zeros, ones in self._tables:
            indices = np.searchsorted(keys[:-1], contexts)
            counts += np.stack([zeros[indices], ones[indices]]) * (
                keys[indices] == contexts
            )
        return counts

    def lack(self, contexts: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the contexts that are missing from every table."""
        return ~self._counts(contexts).any(axis=0)

    def _log_odds(self, grams: np.ndarray, orders: Sequence[int]) -> np.ndarray:
        """Return the predicted log odds of the observed bit value for each n-gram, order and bit."""
        *lower_orders, order = orders
        lower_log_odds = np.zeros((len(grams), 0, 8), np.float32)
        odds = np.float32(1)
        if lower_orders:
            suffixes, inverse = np.unique(
                grams & _low_bytes_mask(lower_orders[-1] + 1), return_inverse=True
            )
            lower_log_odds = self._log_odds(suffixes, lower_orders)
            lower_log_odds, odds = (
                lower_log_odds[inverse],
                np.exp(lower_log_odds[:, -1])[inverse],
            )
        contexts, bits = bit_contexts(grams, order)
        (zeros, ones), prior_against = self._counts(
            contexts
        ), self.settings.prior_weight / (1 + odds)
        odds = (np.where(bits, ones, zeros) + prior_against * odds) / (
            np.where(bits, zeros, ones) + prior_against
        )
        return np.concatenate(
            [lower_log_odds, np.log(odds).clip(-12, 12)[:, None]], axis=1
        )

    def predict(self, grams: np.ndarray) -> np.ndarray:
        """Return one `prediction_type` record per n-gram, reusing computation across shared suffixes."""
        predictions = np.empty(len(grams), self.settings.prediction_type())
        predictions["gram"], suffix_order = grams, np.argsort(grams.byteswap())
        for start in range(0, len(grams), _GRAMS_IN_CACHE):
            batch_idx = suffix_order[start : start + _GRAMS_IN_CACHE]
            log_odds = self._log_odds(grams[batch_idx], self.settings.orders)
            predictions["inputs"][batch_idx] = np.rint(log_odds / _INPUT_UNIT).reshape(
                len(batch_idx), -1
            )
        return predictions


class ContextMixer:
    """Scores texts. Predictions depend only on the n-gram, so `inputs` are cached for previously seen `grams`."""

    def __init__(self, predictors: BitPredictors):
        self.predictors = predictors
        self.settings = predictors.settings
        self.grams, self.inputs = np.zeros(0, np.uint64), np.zeros(
            (1, 8 * len(self.settings.orders)), np.int8
        )

    def _rows(self, grams: np.ndarray, overrides: np.ndarray) -> np.ndarray:
        """Return each n-gram's row index in `inputs`, adding unseen n-grams to the cache."""
        num_cached = len(self.grams) if len(self.grams) <= _GRAMS_REMEMBERED else 0
        encoded = (
            pa.chunked_array([self.grams[:num_cached], grams])
            .dictionary_encode()
            .chunks[-1]
        )
        self.grams = encoded.dictionary.to_numpy()
        predictions = self.predictors.predict(self.grams[num_cached:])
        _, prediction_idx, override_idx = np.intersect1d(
            predictions["gram"], overrides["gram"], return_indices=True
        )
        predictions[prediction_idx] = overrides[override_idx]
        self.inputs = np.concatenate(
            [self.inputs[:num_cached], predictions["inputs"], self.inputs[-1:]]
        )
        return encoded.indices.to_numpy()

    def _mix(
        self, rows: np.ndarray, sizes: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return each lane's code length in bits. A lane holds the bytes of one text that share a gate.

        `rows` holds each byte's row index in `inputs`, grouped by lane. All lanes advance together, one block per step,
        and their `weights` are updated in place. The last row of `inputs` is all zeros and serves as no-op padding.
        """
        block = np.arange(self.settings.block_bytes)
        bit_basis = np.eye(8, dtype=np.float32)[:, None] * _INPUT_UNIT / 2
        starts = sizes_to_offsets(sizes)[:-1]
        bits_saved = np.zeros(len(sizes))
        for offset in range(0, sizes.max(), len(block)):
            active = np.flatnonzero(sizes > offset)
            for lanes in np.split(
                active, range(_LANES_IN_CACHE, len(active), _LANES_IN_CACHE)
            ):
                block_rows = rows.take(
                    starts[lanes, None] + (offset + block), mode="clip"
                )
                block_rows[offset + block >= sizes[lanes, None]] = -1
                inputs = self.inputs.take(block_rows, axis=0).astype(np.float32)
                weight_matrix = (weights[lanes, None] * bit_basis).reshape(
                    len(lanes), 8, -1
                )
                # Compute sigmoid(x) as (1 + tanh(x / 2)) / 2, which is the fastest form.
                margin = np.tanh(weight_matrix @ inputs.transpose(0, 2, 1))
                margin *= _MOST_CERTAIN
                bits_saved[lanes] += np.log2((1 + margin).prod(axis=1)).sum(axis=1)
                gradient = (
                    ((1 - margin) @ inputs)
                    .reshape(len(lanes), 8, -1, 8)
                    .diagonal(0, 1, 3)
                )
                weights[lanes] += (
                    self.settings.learning_rate * _INPUT_UNIT / 2 * gradient
                )
        return 8 * sizes - bits_saved

    def bits(self, tokenized: TokenizedTexts, predictions: bytes = b"") -> np.ndarray:
        """Return each text's code length in bits. Records in `predictions` override the predictors' output."""
        bits = np.zeros(len(tokenized.word_counts))
        overrides = np.frombuffer(predictions, self.settings.prediction_type())
        weights = np.tile(
            self.settings.first_weights()[:, None], (GATES, len(bits), 1, 8)
        )
        for grams, text_idx, starts in iter_gram_chunks(
            tokenized, self.settings.orders[-1]
        ):
            rows = self._rows(grams, overrides)
            gates = _GATE_OF_BYTE[grams.view(np.uint8)[1::8]]
            for gate in range(GATES):
                mask = gates == gate
                gate_weights = weights[gate, text_idx]
                bits[text_idx] += self._mix(
                    rows[mask],
                    np.add.reduceat(mask, starts, dtype=np.int32),
                    gate_weights,
                )
                weights[gate, text_idx] = gate_weights
        return bits
