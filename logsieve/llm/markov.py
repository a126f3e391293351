"""Forward-backward algorithm for a hidden Markov model, vectorized over a batch of sequences.

Both passes are scaled as in Rabiner, "A Tutorial on Hidden Markov Models" (1989): the forward
variables are normalized at every step, and the product of the normalizers is the likelihood.

A time step is efficient only when vectorized over many sequences, so the few longest sequences in a
batch are split into chunks that are processed together. This does not affect results: each chunk is
first reduced to a transfer matrix, and chaining those gives the exact forward and backward
variables at every chunk boundary.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from logsieve.llm.arrays import concat_ranges, start_offsets

# Initial self-transition weight. Persistent states quickly learn to separate languages and styles.
_INITIAL_PERSISTENCE = 0.95
_INITIAL_SPREAD = 0.5
_TRANSITION_PSEUDO_COUNT = 0.1
_PIECE_STEPS = 256
# A forward step costs as much as this many transfer matrix updates; a backward step costs double.
_STEP_COST = 10
_CACHE_BLOCK_ROWS = 16_384

# One time step's slice, its normalized forward variables, and the normalizers.
_Step = tuple[slice, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class HiddenMarkov:
    """An HMM defined by `start[state]`, `transition[state, next]` and `emission[symbol, state]`.

    All probabilities must be strictly positive, as they are from `around` and `reestimated`.
    """

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def around(cls, symbol_probs: np.ndarray, states: int, seed: int) -> "HiddenMarkov":
        """Initialize a model whose emissions are `symbol_probs`, randomly perturbed per state."""
        noise = np.random.default_rng(seed).lognormal(
            0, _INITIAL_SPREAD, (len(symbol_probs), states)
        )
        transition = (
            _INITIAL_PERSISTENCE * np.eye(states) + (1 - _INITIAL_PERSISTENCE) / states
        )
        return cls(
            np.full(states, 1 / states),
            transition,
            _normalize(symbol_probs[:, None] * noise, 0),
        )

    @property
    def size(self) -> int:
        """The number of parameters."""
        return self.start.size + self.transition.size + self.emission.size

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        chunks = self._cut(symbols, lengths, _STEP_COST)
        scales = np.empty(len(symbols))
        for step_slice, _, scale in self._forward(chunks.steps, chunks.predicted):
            scales[step_slice] = scale
        return np.add.reduceat(
            np.log10(scales)[chunks.steps.places], start_offsets(lengths)
        )

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute the expected start, transition and emission counts of the sequences (E-step)."""
        chunks = self._cut(symbols, lengths, 3 * _STEP_COST)
        steps, states = chunks.steps, len(self.start)
        # Single precision halves the memory traffic and is accurate enough for counts.
        model = HiddenMarkov(
            *(np.float32(p) for p in (self.start, self.transition, self.emission))
        )
        occupancy = np.empty((len(symbols), states), np.float32)
        for step_slice, alpha, _ in model._forward(steps, np.float32(chunks.predicted)):
            occupancy[step_slice] = alpha
        occupancy[steps.ends] = _normalize(occupancy[steps.ends] * chunks.after, 1)
        transitions = model._backward(steps, occupancy)

        initial_occupancy = occupancy[: len(steps.order)]
        transitions += chunks.before.T @ (initial_occupancy / chunks.predicted)
        starts = initial_occupancy[~chunks.before.any(axis=1)].sum(
            axis=0, dtype=np.float64
        )
        emissions = _sums_by_symbol(steps.symbols, occupancy, len(self.emission))
        return np.vstack([starts, transitions * self.transition, emissions]).ravel()

    def reestimated(
        self, counts: np.ndarray, symbol_probs: np.ndarray
    ) -> "HiddenMarkov":
        """Fit a model to `expected_counts` (M-step), smoothing emissions towards `symbol_probs`."""
        states = len(self.start)
        starts, transitions, emissions = np.split(
            counts.reshape(-1, states), [1, 1 + states]
        )
        return HiddenMarkov(
            _normalize(starts[0] + _TRANSITION_PSEUDO_COUNT, 0),
            _normalize(transitions + _TRANSITION_PSEUDO_COUNT, 1),
            _normalize(emissions + len(symbol_probs) * symbol_probs[:, None], 0),
        )

    def _cut(
        self, symbols: np.ndarray, lengths: np.ndarray, step_cost: int
    ) -> "_Pieces":
        """Split the longest sequences to minimize estimated runtime. The rest are one chunk each."""
        limits = np.append(np.sort(lengths[lengths > _PIECE_STEPS])[::-1], _PIECE_STEPS)
        is_long = (
            lengths > limits[np.argmin(start_offsets(limits) + step_cost * limits)]
        )
        chunk_counts = np.where(is_long, -(-lengths // _PIECE_STEPS), 1)
        chunk_positions = concat_ranges(0, chunk_counts)
        starts = (
            np.repeat(start_offsets(lengths), chunk_counts)
            + chunk_positions * _PIECE_STEPS
        )
        sizes = np.diff(starts, append=len(symbols))

        split_idx = np.flatnonzero(np.repeat(is_long, chunk_counts))
        split_steps = _Steps.of(
            symbols[concat_ranges(starts[split_idx], sizes[split_idx])],
            sizes[split_idx],
        )
        transfer = dict(zip(split_idx[split_steps.order], self._across(split_steps)))
        priors = np.tile(self.start, (len(sizes), 1))
        prev_alpha = np.zeros_like(priors)
        end_beta = np.ones_like(priors)
        for chunk in np.flatnonzero(chunk_positions):
            prev_alpha[chunk] = _normalize(priors[chunk - 1] @ transfer[chunk - 1], 0)
            priors[chunk] = prev_alpha[chunk] @ self.transition
        for chunk in np.flatnonzero(chunk_positions)[::-1]:
            end_beta[chunk - 1] = _normalize(
                self.transition @ transfer[chunk] @ end_beta[chunk], 0
            )
        steps = _Steps.of(symbols, sizes)
        return _Pieces(
            steps, prev_alpha[steps.order], priors[steps.order], end_beta[steps.order]
        )

    def _across(self, steps: "_Steps") -> np.ndarray:
        """Return each sequence's scaled transfer matrix, P(sequence, last state | first state)."""
        states, offset = len(self.start), 0
        products = np.tile(np.eye(states), (len(steps.order), 1, 1))
        for width in map(int, steps.widths):
            active = products[:width]
            emissions = self.emission.take(
                steps.symbols[offset : offset + width], axis=0
            )
            emissions /= active[:, 0].sum(axis=1, keepdims=True)
            propagated = (
                active.reshape(-1, states) @ self.transition if offset else active
            )
            np.multiply(
                propagated.reshape(active.shape), emissions[:, None, :], out=active
            )
            offset += width
        return products

    def _forward(self, steps: "_Steps", priors: np.ndarray) -> Iterator[_Step]:
        """Yield each step of the forward pass, given the initial state distributions `priors`."""
        # Multiplying by a ones matrix fills each row with its sum, faster than broadcasting.
        ones, offset = np.ones_like(self.transition), 0
        for width in map(int, steps.widths):
            step_slice = slice(offset, offset + width)
            alpha = self.emission.take(steps.symbols[step_slice], axis=0)
            alpha *= priors[:width]
            scale = alpha @ ones
            alpha /= scale
            yield step_slice, alpha, scale[:, 0]
            priors = alpha @ self.transition
            offset = step_slice.stop

    def _backward(self, steps: "_Steps", occupancy: np.ndarray) -> np.ndarray:
        """Convert forward variables to posterior state probabilities in place.

        The rows at `steps.ends` must already be posteriors. Return the expected transition counts
        divided by the transition probabilities.
        """
        transition_sums = np.zeros(self.transition.shape)
        transition_t = self.transition.T.copy()
        next_occupancy = occupancy[:0]
        for offset, width in zip(
            start_offsets(steps.widths)[::-1].tolist(), steps.widths[::-1]
        ):
            active = occupancy[offset : offset + len(next_occupancy)]
            posterior_ratio = next_occupancy / (active @ self.transition)
            transition_sums += active.T @ posterior_ratio
            active *= posterior_ratio @ transition_t
            next_occupancy = occupancy[offset : offset + width]
        return transition_sums


@dataclass(frozen=True)
class _Steps:
    """Non-empty sequences packed in time-major order, longest first, so each step is one slice.

    `widths` counts the active sequences at each step, `order` gives their order within a slice, and
    `ends` indexes their last symbols. `places` maps original symbol indices to packed indices.
    """

    symbols: np.ndarray
    widths: np.ndarray
    order: np.ndarray
    ends: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray, lengths: np.ndarray) -> "_Steps":
        time_steps = concat_ranges(0, lengths)
        widths = np.bincount(time_steps)
        order = np.argsort(-lengths, kind="stable")
        packed_idx = start_offsets(widths)[time_steps] + np.repeat(
            np.argsort(order), lengths
        )
        packed = np.empty(len(symbols), np.intp)
        packed[packed_idx] = symbols
        return cls(
            packed, widths, order, packed_idx[np.cumsum(lengths)[order] - 1], packed_idx
        )


@dataclass(frozen=True)
class _Pieces:
    """Sequence chunks and their boundary conditions, ordered by `steps.order`.

    For each chunk, `before` holds the preceding symbol's forward variables (zeros if there is
    none), `predicted` the initial state distribution, and `after` the scaled backward variables of
    its last symbol.
    """

    steps: _Steps
    before: np.ndarray
    predicted: np.ndarray
    after: np.ndarray


def _sums_by_symbol(symbols: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum rows by symbol, one block at a time so that column reads hit the CPU cache."""
    sums = np.zeros((rows.shape[1], size))
    for offset in range(0, len(rows), _CACHE_BLOCK_ROWS):
        block = slice(offset, offset + _CACHE_BLOCK_ROWS)
        for column_sums, column in zip(sums, rows[block].T):
            column_sums += np.bincount(symbols[block], column, size)
    return sums.T


def _normalize(weights: np.ndarray, axis: int) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)
