"""The forecaster: one LSTM step over L lagged values, 4 units, one linear output.

The input is a single time step carrying L features and the state starts at
zero, so the forget gate and the recurrent weights never affect the output:

    a = K x + b                       K is 12 x L: rows 0-3 input gate,
    i = sigmoid(a[0:4])               4-7 cell candidate, 8-11 output gate
    g = tanh(a[4:8])
    o = sigmoid(a[8:12])
    h = o * tanh(i * g)
    y = dense . h + dense_bias

``forecasts`` evaluates this for whole series, one row per model and series.
``fit_many`` trains it with plain NumPy on the samples of a few trials at a time,
inside a Spark task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quartercast import config

# Adam settings: learning rate, moment decay rates and epsilon.
LEARNING_RATE = 0.001
BETA_1 = 0.9
BETA_2 = 0.999
EPSILON = 1e-7

# Models fitted at the same time: more save little, and with more samples in a step its arrays leave the cache.
MODELS_TOGETHER = 128
SAMPLES_TOGETHER = 3200

# What the kernel's rows are multiplied by, so that each gate is a sigmoid of the negative.
_GATE_SCALE = np.repeat([-1.0, -2.0, -1.0], config.UNITS)[:, None]


def sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, elementwise."""
    return 1.0 / (1.0 + np.exp(-x))


def forward(kernel: np.ndarray, bias: np.ndarray, dense: np.ndarray, dense_bias: float,
            x: np.ndarray) -> np.ndarray:
    """Scaled forecasts for a batch ``x`` of shape (n, L)."""
    u = config.UNITS
    a = x @ kernel.T + bias
    i, g, o = sigmoid(a[:, :u]), np.tanh(a[:, u:2 * u]), sigmoid(a[:, 2 * u:])
    return (o * np.tanh(i * g)) @ dense + dense_bias


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def forecasts(values: pa.Array, weights: pa.Array, look_back: pa.Array) -> pa.Array:
    """Scaled forecasts of a model over a series: one per run of ``look_back`` values, in order.

    Element j is made from values j .. j + look_back - 1. A series shorter than that
    gives an empty array, NULL values or weights give NULL, and weights made for
    another look-back are an error.
    """
    out = []
    for series, model, length in zip(values, weights, look_back.to_pylist()):
        if not series.is_valid or not model.is_valid:
            out.append(None)
            continue
        kernel, bias, dense = (np.array(model[part].as_py(), dtype=float) for part in ("kernel", "bias", "dense"))
        if (kernel.shape, bias.shape, dense.shape) != ((3 * config.UNITS, length), (3 * config.UNITS,), (config.UNITS,)):
            raise ValueError(f"the model's weights do not fit a frame of length {length}")
        series = series.values.to_numpy(zero_copy_only=False)
        runs = (np.lib.stride_tricks.sliding_window_view(series, length) if len(series) >= length
                else np.empty((0, length)))
        out.append(forward(kernel, bias, dense, model["dense_bias"].as_py(), runs))
    return pa.array(out, pa.list_(pa.float64()))


def loss_and_grads(params: list[np.ndarray | None], x: np.ndarray, y: np.ndarray,
                   share: np.ndarray | None = None, with_loss: bool = True):
    """Mean squared error over the batch and its gradient for each parameter.

    All arrays may have one more leading dimension, for several models with a batch
    each. ``share`` is each sample's part in the mean, by default an equal one. The bias
    may be None, with the kernel's last column in its place, if samples end with a 1.
    """
    kernel, bias, dense, dense_bias = params
    u = config.UNITS
    share = 1.0 / y.shape[-1] if share is None else share
    # The units come first, so that each gate of all models is one block of memory.
    s = np.empty((3 * u, *y.shape))
    np.matmul(kernel * _GATE_SCALE, np.swapaxes(x, -1, -2), out=np.moveaxis(s, 0, -2))
    if bias is not None:
        s += np.moveaxis(bias * _GATE_SCALE[:, 0], -1, 0)[..., None]
    # sigmoid(a) = 1 / (1 + exp(-a)) and tanh(a) = 2 sigmoid(2a) - 1: an exponential takes less time than tanh.
    _sigmoid_of_negative(s)
    i, g, o = s[:u], s[u:2 * u], s[2 * u:]
    g *= 2.0
    g -= 1.0
    tc = i * g
    tc *= -2.0
    _sigmoid_of_negative(tc)
    tc *= 2.0
    tc -= 1.0
    h = o * tc
    by_model = np.moveaxis(h, 0, -2)
    diff = (dense[..., None, :] @ by_model)[..., 0, :]
    diff += dense_bias
    diff -= y
    loss = (share * diff * diff).sum(-1) if with_loss else 0.0
    d_pred = diff
    d_pred *= share
    d_pred *= 2.0
    d_dense = (by_model @ d_pred[..., None])[..., 0]
    d_h = np.moveaxis(dense, -1, 0)[..., None] * d_pred
    # From here on each gate's values give way to the gradient of its input.
    tc *= tc
    np.subtract(1.0, tc, out=tc)
    tc *= o
    tc *= d_h
    h *= d_h
    np.subtract(1.0, o, out=o)
    o *= h
    tc *= i
    np.subtract(1.0, i, out=i)
    i *= g
    i *= tc
    g *= g
    np.subtract(1.0, g, out=g)
    g *= tc
    d_a = np.moveaxis(s, 0, -2)
    return loss, [d_a @ x, None if bias is None else d_a.sum(-1), d_dense, d_pred.sum(-1, keepdims=True)]


def _sigmoid_of_negative(x: np.ndarray) -> None:
    """Replace each value of ``x`` by sigmoid(-x), which is 0 where the exponential overflows."""
    with np.errstate(over="ignore"):
        np.exp(x, out=x)
    x += 1.0
    np.divide(1.0, x, out=x)


def initial_params(look_back: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Glorot-uniform kernels (as for a 16-column LSTM kernel and a 4x1 dense), zero biases."""
    u = config.UNITS
    limit = np.sqrt(6.0 / (look_back + 4 * u))
    full = rng.uniform(-limit, limit, size=(look_back, 4 * u))
    # Columns of the full kernel are ordered input, forget, cell, output.
    kernel = np.concatenate([full[:, :u], full[:, 2 * u:3 * u], full[:, 3 * u:]], axis=1).T
    dense = rng.uniform(-np.sqrt(6.0 / (u + 1)), np.sqrt(6.0 / (u + 1)), size=u)
    return [np.ascontiguousarray(kernel), np.zeros(3 * u), dense, np.zeros(1)]


def fit(x: np.ndarray, y: np.ndarray, epochs: int, batch_size: int, seed: int):
    """Train on samples ``x`` (n, L) and labels ``y`` (n,) with Adam and per-epoch shuffles.

    The last short batch of an epoch is kept. Returns (kernel, bias, dense, dense_bias).
    """
    return fit_many([(x, y, epochs, batch_size, seed)])[0]


def fit_many(trials: list[tuple[np.ndarray, np.ndarray, int, int, int]]) -> list[tuple]:
    """``fit`` of each (x, y, epochs, batch_size, seed), many at a time.

    Models of one shape take their steps together, so that each NumPy call works on all
    of them. None sees another's samples, and its weights do not depend on the others.
    """
    width = lambda t: min(t[3], len(t[1]))
    steps = lambda t: t[2] * -(-len(t[1]) // width(t))
    alike: dict[tuple[int, int], list[int]] = {}
    for at, trial in enumerate(trials):
        alike.setdefault((trial[0].shape[1], width(trial)), []).append(at)
    fitted = [None] * len(trials)
    for (_, batch), places in alike.items():
        places.sort(key=lambda at: -steps(trials[at]))
        count = max(1, min(MODELS_TOGETHER, SAMPLES_TOGETHER // batch))
        for first in range(0, len(places), count):
            some = places[first:first + count]
            for at, weights in zip(some, _fit_alike([trials[at] for at in some], batch)):
                fitted[at] = weights
    return fitted


def _fit_alike(trials: list[tuple], width: int) -> list[tuple]:
    """Fit trials of one look-back and batch width, those with most steps first."""
    look_back, units = trials[0][0].shape[1], config.UNITS
    counts = [len(y) for _, y, *_ in trials]
    steps = [epochs * -(-n // width) for n, (_, _, epochs, *_) in zip(counts, trials)]
    # The samples of each step and their parts in its mean; a short batch is filled up with parts of 0.
    rows = np.zeros((steps[0], len(trials), width), "i4")
    share = np.zeros((steps[0], len(trials), width))
    start, flat = 0, []
    for t, (_, _, epochs, _, seed) in enumerate(trials):
        rng = np.random.default_rng(seed)
        kernel, bias, *others = initial_params(look_back, rng)
        flat.append(np.concatenate([np.column_stack([kernel, bias]).ravel(), *others]))
        n, batches = counts[t], -(-counts[t] // width)
        order = np.zeros((epochs, batches * width), "i4")
        for epoch in order:
            epoch[:n] = rng.permutation(n)
        rows[:steps[t], t] = order.reshape(-1, width) + start
        real = (np.arange(batches * width) < n).reshape(batches, width)
        share[:steps[t], t] = np.tile(real / real.sum(1, keepdims=True), (epochs, 1))
        start += n
    # Each sample ends with a 1 and each kernel with its bias, which spares the bias steps of its own.
    x, y = np.ones((start, look_back + 1)), np.concatenate([t[1] for t in trials])
    np.concatenate([t[0] for t in trials], out=x[:, :-1])

    # Views into one vector per model, so a single Adam update moves all parameters.
    flat = np.stack(flat)
    ends = [3 * units * (look_back + 1), 3 * units * (look_back + 1) + units]
    def params(count: int) -> list[np.ndarray | None]:
        kernel, dense, dense_bias = np.split(flat[:count], ends, axis=1)
        return [kernel.reshape(count, 3 * units, look_back + 1), None, dense, dense_bias]
    # Adam's moments without their constant factors, which are in the step and in epsilon instead.
    m, v, active, views = np.zeros_like(flat), np.zeros_like(flat), len(trials), params(len(trials))
    rate, epsilon = LEARNING_RATE * (1.0 - BETA_1) / np.sqrt(1.0 - BETA_2), EPSILON / np.sqrt(1.0 - BETA_2)
    for step in range(steps[0]):
        if steps[active - 1] <= step:
            active = sum(s > step for s in steps)
            views = params(active)
        at = rows[step, :active]
        _, (kernel, _, *others) = loss_and_grads(views, x.take(at, axis=0), y.take(at), share[step, :active],
                                                 with_loss=False)
        g = np.concatenate([kernel.reshape(active, -1), *others], axis=1)
        m_now, v_now = m[:active], v[:active]
        m_now *= BETA_1
        m_now += g
        v_now *= BETA_2
        g *= g
        v_now += g
        np.sqrt(v_now, out=g)
        g += epsilon
        np.divide(m_now, g, out=g)
        g *= rate * np.sqrt(1.0 - BETA_2 ** (step + 1)) / (1.0 - BETA_1 ** (step + 1))
        flat[:active] -= g
    kernels, _, denses, dense_biases = params(len(trials))
    return [(k[:, :-1].copy(), k[:, -1].copy(), d.copy(), float(c[0]))
            for k, d, c in zip(kernels, denses, dense_biases)]
