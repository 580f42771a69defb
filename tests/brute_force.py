"""Naive, row-by-row reference implementations of the forecaster and the detectors."""

import numpy as np


def reference_forward_pass(model: dict, window: np.ndarray) -> float:
    def sigmoid(x):
        return (1 + np.tanh(x / 2)) / 2

    hidden_size = model["hidden_size"]
    for layer in model["layers"]:
        w_ih, w_hh = (
            np.reshape(layer[name], (4 * hidden_size, -1)) for name in ("w_ih", "w_hh")
        )
        state = np.zeros(hidden_size)
        cell = np.zeros(hidden_size)
        states = []
        for x in window:
            i, f, g, o = (
                w_ih @ x + layer["b_ih"] + w_hh @ state + layer["b_hh"]
            ).reshape(4, -1)
            cell = sigmoid(f) * cell + sigmoid(i) * np.tanh(g)
            state = sigmoid(o) * np.tanh(cell)
            states.append(state)
        window = states
    return float(np.dot(model["out_weights"], state) + model["out_bias"])


def mean_batch_loss(errors: np.ndarray) -> float:
    return np.mean(
        [np.mean(errors[i : i + 32] ** 2) for i in range(0, len(errors), 32)]
    )


def zscore_flag(loads: np.ndarray, position: int) -> int:
    window = loads[position - 72 : position]
    window = window[~np.isnan(window)]
    if len(set(window)) < 2:
        return 0
    return int(abs(loads[position] - window.mean()) > 2.5 * window.std(ddof=1))


def run_ids(flags: list[int]) -> list[int]:
    return np.cumsum(np.diff(flags, prepend=-1) != 0).tolist()


def sigma_clip(residuals: np.ndarray) -> tuple:
    """Iteratively remove 3-sigma outliers.

    Returns the input count, the number removed in the first iteration, the total number removed,
    the number of iterations, and the mean and standard deviation of the remaining residuals.
    """
    inliers, removed_counts = residuals, []
    while (
        len(set(inliers)) > 1
        and (is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std()).any()
    ):
        inliers = inliers[~is_outlier]
        removed_counts.append(int(is_outlier.sum()))
    return (
        len(residuals),
        sum(removed_counts[:1]),
        sum(removed_counts),
        len(removed_counts),
        inliers.mean(),
        inliers.std(),
    )
