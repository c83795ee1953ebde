"""The scoring network: ``d -> 128 -> 64 -> 1`` with ReLU between layers and a logit out.

Inputs are standardized first, ``z = (x - mean) / scale``, with the statistics
stored beside the weights. Inputs are taken as float32 values and the arithmetic
is done in float64, for training and scoring alike.

On Spark the network runs inside an iterator ``pandas_udf``: Arrow hands each
task column batches, NumPy does one matrix product per layer per batch, and the
parameters (about 10k doubles) travel once per task in the closure.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

HIDDEN = (128, 64)


@dataclass
class Network:
    """Scaler statistics and weights of one model version."""

    feature_order: list[str]
    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray  # (h1, d)
    b1: np.ndarray
    w2: np.ndarray  # (h2, h1)
    b2: np.ndarray
    w3: np.ndarray  # (h2,)
    b3: np.ndarray  # (1,)

    @property
    def n_inputs(self) -> int:
        return len(self.feature_order)

    @classmethod
    def from_row(cls, row) -> "Network":
        """Build from a registry row: flat row-major arrays w1 (h1 x d), w2 (h2 x h1), w3, b1..b3."""
        d = len(row["feature_order"])
        b1 = np.asarray(row["b1"], dtype=np.float64)
        b2 = np.asarray(row["b2"], dtype=np.float64)
        return cls(
            feature_order=list(row["feature_order"]),
            mean=np.asarray(row["scaler_mean"], dtype=np.float64),
            scale=np.asarray(row["scaler_scale"], dtype=np.float64),
            w1=np.asarray(row["w1"], dtype=np.float64).reshape(len(b1), d),
            b1=b1,
            w2=np.asarray(row["w2"], dtype=np.float64).reshape(len(b2), len(b1)),
            b2=b2,
            w3=np.asarray(row["w3"], dtype=np.float64),
            b3=np.asarray(row["b3"], dtype=np.float64),
        )

    def to_record(self) -> dict:
        """Registry layout: flat row-major arrays."""
        return {
            "feature_order": list(self.feature_order),
            "scaler_mean": self.mean.tolist(),
            "scaler_scale": self.scale.tolist(),
            "w1": self.w1.ravel().tolist(), "b1": self.b1.tolist(),
            "w2": self.w2.ravel().tolist(), "b2": self.b2.tolist(),
            "w3": self.w3.ravel().tolist(), "b3": self.b3.tolist(),
        }

    # -- parameters as one flat vector (for the optimizer) ---------------------------
    def params(self) -> list[np.ndarray]:
        return [self.w1, self.b1, self.w2, self.b2, self.w3, self.b3]

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.params()])

    def with_flat(self, vec: np.ndarray) -> "Network":
        parts, at = [], 0
        for p in self.params():
            parts.append(vec[at:at + p.size].reshape(p.shape).copy())
            at += p.size
        return Network(self.feature_order, self.mean, self.scale, *parts)

    def with_scaler(self, mean: np.ndarray, scale: np.ndarray) -> "Network":
        return Network(self.feature_order, np.asarray(mean, float), np.asarray(scale, float), *self.params())


def init_network(feature_order: Sequence[str], seed: int = 42, hidden: Sequence[int] = HIDDEN) -> Network:
    """Weights and biases uniform in +-1/sqrt(fan_in), identity scaler."""
    rng = np.random.default_rng(seed)
    d = len(feature_order)
    sizes = [d, *hidden, 1]
    layers = []
    for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
        bound = 1.0 / np.sqrt(fan_in)
        layers.append(rng.uniform(-bound, bound, size=(fan_out, fan_in)))
        layers.append(rng.uniform(-bound, bound, size=fan_out))
    w1, b1, w2, b2, w3, b3 = layers
    return Network(list(feature_order), np.zeros(d), np.ones(d), w1, b1, w2, b2, w3.ravel(), b3)


def _make_kernels():
    """NumPy kernels defined inside a function so that UDF closures carry them by value.

    Executors then need NumPy only, not this package. Parameters are passed as a
    plain tuple ``(mean, scale, w1, b1, w2, b2, w3, b3)``.
    """
    import numpy as _np

    def _standardize(p, x):
        return (x.astype(_np.float32).astype(_np.float64) - p[0]) / p[1]

    def forward(p, x):
        z = _standardize(p, x)
        h1 = _np.maximum(z @ p[2].T + p[3], 0.0)
        h2 = _np.maximum(h1 @ p[4].T + p[5], 0.0)
        return h2 @ p[6] + p[7][0]

    def loss_and_grad(p, x, y):
        z = _standardize(p, x)
        a1 = z @ p[2].T + p[3]
        h1 = _np.maximum(a1, 0.0)
        a2 = h1 @ p[4].T + p[5]
        h2 = _np.maximum(a2, 0.0)
        out = h2 @ p[6] + p[7][0]
        loss = _np.maximum(out, 0.0) - out * y + _np.log1p(_np.exp(-_np.abs(out)))
        d_out = 1.0 / (1.0 + _np.exp(-out)) - y
        g_w3 = h2.T @ d_out
        g_b3 = _np.array([d_out.sum()])
        d_a2 = _np.outer(d_out, p[6]) * (a2 > 0)
        g_w2 = d_a2.T @ h1
        g_b2 = d_a2.sum(axis=0)
        d_a1 = (d_a2 @ p[4]) * (a1 > 0)
        g_w1 = d_a1.T @ z
        g_b1 = d_a1.sum(axis=0)
        grad = _np.concatenate([g_w1.ravel(), g_b1, g_w2.ravel(), g_b2, g_w3.ravel(), g_b3])
        return float(loss.sum()), grad

    return forward, loss_and_grad


_FORWARD, _LOSS_AND_GRAD = _make_kernels()


def arrays(net: Network) -> tuple:
    return (net.mean, net.scale, net.w1, net.b1, net.w2, net.b2, net.w3, net.b3)


def forward(net: Network, x: np.ndarray) -> np.ndarray:
    """Logits of raw (unscaled) inputs ``x`` of shape (B, d)."""
    return _FORWARD(arrays(net), x)


def loss_and_grad_sums(net: Network, x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Summed binary cross-entropy on logits and its summed gradient (flat, parameter order)."""
    return _LOSS_AND_GRAD(arrays(net), x, y)


def logit_udf(net: Network):
    """An iterator ``pandas_udf`` taking the model's inputs as separate columns, in feature order.

    Separate Arrow columns convert to NumPy faster than one struct column.
    """
    params = arrays(net)
    kernel = _FORWARD

    def network_logit(batches):
        import numpy as _np
        import pandas as _pd

        for cols in batches:
            x = _np.column_stack([c.to_numpy(dtype=_np.float32, na_value=_np.nan) for c in cols])
            yield _pd.Series(kernel(params, x))

    network_logit.__annotations__ = {
        "batches": Iterator[tuple[(pd.Series,) * net.n_inputs]],
        "return": Iterator[pd.Series],
    }
    return F.pandas_udf(network_logit, "double")


def logit(net: Network, feature_cols: Sequence[str] | None = None) -> Column:
    """Logit column of the network over ``feature_cols`` (default: its own feature order)."""
    cols = list(feature_cols or net.feature_order)
    return logit_udf(net)(*[F.col(c).cast("float") for c in cols])


def logits(nets: Sequence[Network]) -> Column:
    """The logits of several networks as one array column, in their order.

    One Python worker per task scores a row with all of them; a :func:`logit`
    column for each would keep a worker per network.
    """
    inputs = list(dict.fromkeys(f for net in nets for f in net.feature_order))
    models = [(arrays(net), [inputs.index(f) for f in net.feature_order]) for net in nets]
    kernel = _FORWARD

    def network_logits(batches):
        import numpy as _np
        import pandas as _pd

        for cols in batches:
            x = _np.column_stack([c.to_numpy(dtype=_np.float32, na_value=_np.nan) for c in cols])
            yield _pd.Series(list(_np.column_stack([kernel(params, x[:, own]) for params, own in models])))

    network_logits.__annotations__ = {
        "batches": Iterator[tuple[(pd.Series,) * len(inputs)]],
        "return": Iterator[pd.Series],
    }
    return F.pandas_udf(network_logits, "array<double>")(*[F.col(c).cast("float") for c in inputs])


def sigmoid(z: Column) -> Column:
    """Probability of a logit; saturates to 0 or 1 without error."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def log_loss_term(z: Column, y: Column) -> Column:
    """Per-row binary cross-entropy on a logit: ``max(z,0) - z*y + log(1 + exp(-|z|))``."""
    return F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))
