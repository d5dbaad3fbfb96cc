"""Scoring, model-store and evaluation jobs."""

import math

import numpy as np
import pytest


def _net(row, x):
    v = list(x)
    for layer in row.layers:
        out = []
        for o in range(layer.n_out):
            acc = layer.bias[o]
            for i in range(layer.n_in):
                acc += layer.weights[o * layer.n_in + i] * v[i]
            out.append(max(acc, 0.0) if layer.activation == "relu" else acc)
        v = out
    return v


def _scaled(scaler, x):
    return [(a - lo) / ((hi - lo) or 1.0) for a, lo, hi in zip(x, scaler.scale_min, scaler.scale_max)]


def test_blend_example():
    x = np.array([[0.0, 1.0]])
    s, t = np.array([[0.2, 0.8]]), np.array([[0.1, 0.9]])
    loss = 0.1 * np.abs(s - x).mean(axis=1) + 0.9 * np.abs(s - t).mean(axis=1)
    assert loss[0] == pytest.approx(0.11)
