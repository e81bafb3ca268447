"""Robust seasonal-trend decomposition using LOESS (Cleveland, Cleveland, McRae and Terpenning, 1990)."""

from dataclasses import dataclass

import numpy as np

# Below this weighted variance of the time offsets, all weight is on one neighbour and no slope can be fitted.
_MIN_SPREAD = 1e-12


@dataclass(frozen=True)
class StlSettings:
    """STL period, smoother window sizes and iteration counts. The defaults are for daily data."""

    period: int = 7
    seasonal_window: int = 7
    trend_window: int = 15
    low_pass_window: int = 9
    inner_passes: int = 2
    reweightings: int = 15


def _kernel_weights(ratio: np.ndarray, power: int) -> np.ndarray:
    """Return bisquare (power 2) or tricube (power 3) weights, set to exactly 1 and 0 near the endpoints."""
    return np.select(
        [ratio <= 0.001, ratio <= 0.999],
        [1.0, (1 - np.minimum(ratio, 1) ** power) ** power],
    )


class _Loess:
    """Local linear smoother for fixed-length series that extrapolates ``overhang`` steps beyond each end."""

    def __init__(self, length: int, window: int, overhang: int = 0):
        positions = np.arange(-overhang, length + overhang)[:, None]
        width = min(window, length)
        self.neighbours = np.clip(
            positions - window // 2, 0, length - width
        ) + np.arange(width)
        self.offsets = self.neighbours - positions
        bandwidth = (
            np.abs(self.offsets).max(axis=1, keepdims=True) + (window - width) // 2
        )
        self.closeness = _kernel_weights(np.abs(self.offsets) / bandwidth, 3)
        self.overhang = overhang

    def __call__(self, values: np.ndarray, robust_weights: np.ndarray) -> np.ndarray:
        weights = self.closeness * robust_weights[self.neighbours]
        total_weight = weights.sum(axis=1, keepdims=True)
        weights /= np.where(total_weight > 0, total_weight, 1)
        mean_offset = (weights * self.offsets).sum(axis=1, keepdims=True)
        centred_offsets = self.offsets - mean_offset
        variance = (weights * centred_offsets**2).sum(axis=1, keepdims=True)
        slope = np.divide(
            -mean_offset,
            variance,
            out=np.zeros_like(variance),
            where=variance > _MIN_SPREAD,
        )
        fitted = (
            weights * (1 + slope * centred_offsets) * values[self.neighbours]
        ).sum(axis=1)

        # If every neighbour is an outlier, fall back to the observed value, or to the nearest fit when extrapolating.
        is_unfitted = total_weight[:, 0] <= 0
        interior = slice(self.overhang, len(fitted) - self.overhang)
        fitted[interior] = np.where(is_unfitted[interior], values, fitted[interior])
        nearest_indices = np.clip(
            np.arange(len(fitted)), interior.start, interior.stop - 1
        )
        return np.where(is_unfitted, fitted[nearest_indices], fitted)


def _moving_mean(values: np.ndarray, window: int) -> np.ndarray:
    return np.convolve(values, np.ones(window), "valid") / window


def decompose(
    values: np.ndarray, settings: StlSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the trend and seasonal components. The series must have no gaps and span at least two periods."""
    length, period = len(values), settings.period
    phases = [slice(phase, None, period) for phase in range(period)]
    seasonal_smoothers = [
        _Loess(len(values[phase]), settings.seasonal_window, overhang=1)
        for phase in phases
    ]
    low_pass_smoother = _Loess(length, settings.low_pass_window)
    trend_smoother = _Loess(length, settings.trend_window)

    trend = np.zeros(length)
    cycles = np.empty(length + 2 * period)
    robust_weights = uniform_weights = np.ones(length)
    for _ in range(settings.reweightings + 1):
        for _ in range(settings.inner_passes):
            detrended = values - trend
            for phase, smoother in zip(phases, seasonal_smoothers):
                cycles[phase] = smoother(detrended[phase], robust_weights[phase])
            low_pass = _moving_mean(
                _moving_mean(_moving_mean(cycles, period), period), 3
            )
            seasonal = cycles[period:-period] - low_pass_smoother(
                low_pass, uniform_weights
            )
            trend = trend_smoother(values - seasonal, robust_weights)
        abs_residuals = np.abs(values - trend - seasonal)
        scale = 6 * np.median(abs_residuals)
        robust_weights = (
            _kernel_weights(np.minimum(abs_residuals, scale) / scale, 2)
            if scale > 0
            else uniform_weights
        )
    return trend, seasonal
