"""Hilbert curve ordering of vectors, using shifted grids over random projections."""

from typing import NamedTuple

import numpy as np

_KEY_BITS = 60
_MAX_BITS_PER_AXIS = 16
# The grid's width and its maximum shift in either direction, in standard deviations along each axis.
_GRID_DEVIATIONS = 8.0
_SHIFT_DEVIATIONS = 0.5


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each grid cell (Skilling, 2004).

    `cells` has shape (axes, points), with `bits` bits per axis.
    """
    axes = cells.astype(np.int32)
    for bit in reversed(range(1, bits)):
        low_mask = (1 << bit) - 1
        for axis in axes:
            invert_mask = (axis >> bit & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask - invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    keys = np.zeros(axes.shape[1], np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | axis >> bit & 1
    # The interleaved bits are the Gray code of the Hilbert index, so decode them.
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys


class ShiftedCurves(NamedTuple):
    """Per-curve affine maps from centred vectors to the unit cube, with shape (curves, axes, dimensions)."""

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fitted(
        cls, sample: np.ndarray, num_curves: int, num_axes: int, seed: int
    ) -> "ShiftedCurves":
        """Build random orthogonal projections onto at most `num_axes` axes, scaled to the spread of the sample."""
        rng = np.random.default_rng(seed)
        dimensions = sample.shape[1]
        centre = sample.mean(axis=0)
        num_axes = min(num_axes, dimensions, _KEY_BITS)
        projections = np.linalg.qr(rng.normal(size=(num_curves, dimensions, num_axes)))[
            0
        ].transpose(0, 2, 1)
        std_devs = (projections @ (sample - centre).T).std(axis=2, keepdims=True)
        scales = _GRID_DEVIATIONS * np.where(std_devs > 0, std_devs, 1.0)
        shifts = (
            0.5
            + rng.uniform(-1, 1, (num_curves, num_axes, 1))
            * _SHIFT_DEVIATIONS
            / _GRID_DEVIATIONS
        )
        return cls(centre, projections / scales, shifts)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return Hilbert keys with shape (curves, vectors). Outliers are clipped to the grid's outermost cells."""
        bits = min(_KEY_BITS // self.projections.shape[1], _MAX_BITS_PER_AXIS)
        centred = (vectors - self.centre).T
        projected = (
            projection @ centred + shift
            for projection, shift in zip(self.projections, self.shifts)
        )
        return np.stack(
            [
                hilbert_keys(np.clip(coords * (1 << bits), 0, (1 << bits) - 1), bits)
                for coords in projected
            ]
        )
