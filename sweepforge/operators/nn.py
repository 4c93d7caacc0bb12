"""Per-batch maths of bias-free dense networks, used inside Arrow tasks.

This is the small numeric helper that the Spark training and scoring jobs
call on each Arrow batch: forward pass, loss, back-propagation and the three
update rules.  Row distribution, shuffling, batching across partitions,
aggregation of gradients and weight averaging are Spark's job
(:mod:`sweepforge.operators.training`).
Callers run these inside ``np.errstate(all="ignore")``: diverging runs
overflow to infinities and NaN, which is a legitimate training outcome.
"""

from __future__ import annotations

import numpy as np

# Probability clip used by binary cross-entropy.
BCE_EPS = 1e-12
# Input clip of the sigmoid.
SIGMOID_CLIP = 500.0
# Default hyper-parameters of the update rules.
MOMENTUM_BETA = 0.9
ADABELIEF_BETA1 = 0.9
ADABELIEF_BETA2 = 0.999
ADABELIEF_EPS = 1e-8
# Weight initialisation: Normal(0, INIT_STD), one generator seeded once, drawn in layer order.
INIT_STD = 0.1
SEED = 42


def activate(name: str, z: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """The activations of ``z``, in ``out`` if given (which may be ``z``)."""
    if name == "relu":
        return np.maximum(z, 0.0, out=out)
    if name == "sigmoid":
        out = np.clip(z, -SIGMOID_CLIP, SIGMOID_CLIP, out=out)
        np.exp(np.negative(out, out=out), out=out)
        out += 1.0
        return np.divide(1.0, out, out=out)
    if name == "tanh":
        return np.tanh(z, out=out)
    if name == "linear":
        return z
    raise ValueError(f"unknown activation {name!r}")


def activate_backward(name: str, z: np.ndarray, a: np.ndarray, g: np.ndarray) -> np.ndarray:
    if name == "relu":
        return g * (z > 0)
    if name == "sigmoid":
        out = g * a
        out *= 1.0 - a
        return out
    if name == "tanh":
        return g * (1.0 - a * a)
    if name == "linear":
        return g
    raise ValueError(f"unknown activation {name!r}")


def init_weights(sizes: list[int], seed: int = SEED) -> list[np.ndarray]:
    """Weights for layer widths ``sizes`` (inputs first), Normal(0, 0.1)."""
    rng = np.random.RandomState(seed)
    return [rng.normal(0.0, INIT_STD, (sizes[k], sizes[k + 1])) for k in range(len(sizes) - 1)]


def forward(x: np.ndarray, weights: list[np.ndarray], acts: list[str]):
    """Pre-activations and activations of every layer (activations include the input)."""
    zs, outs = [], [x]
    for w, a in zip(weights, acts):
        z = outs[-1] @ w
        zs.append(z)
        outs.append(activate(a, z))
    return zs, outs


def predict(x: np.ndarray, weights: list[np.ndarray], acts: list[str]) -> np.ndarray:
    out = x
    for w, a in zip(weights, acts):
        out = activate(a, out @ w)
    return out


def loss_terms(loss: str, y: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Per-row loss: BCE on clipped probabilities, or squared error."""
    if loss == "bce":
        q = np.clip(p, BCE_EPS, 1.0 - BCE_EPS)
        return -(y * np.log(q) + (1.0 - y) * np.log(1.0 - q))
    return (y - p) ** 2


def loss_gradient(loss: str, y: np.ndarray, p: np.ndarray, n: float) -> np.ndarray:
    """Derivative of the mean loss over ``n`` rows with respect to the output."""
    if loss == "bce":
        q = np.clip(p, BCE_EPS, 1.0 - BCE_EPS)
        return -(y / q - (1.0 - y) / (1.0 - q)) / n
    return 2.0 * (p - y) / n


def gradients(x, y, weights, acts, loss, n):
    """Gradient of the mean loss over ``n`` rows, contributed by rows ``x``.

    Summing the result over disjoint row sets with the same ``n`` gives the
    gradient over their union, which is what lets Spark aggregate partial
    gradients from partitions.  Returns ``(grads, loss_sum)``.
    """
    zs, outs = forward(x, weights, acts)
    p = outs[-1]
    g = loss_gradient(loss, y, p, n)
    grads = [None] * len(weights)
    for k in range(len(weights) - 1, -1, -1):
        g = activate_backward(acts[k], zs[k], outs[k + 1], g)
        grads[k] = outs[k].T @ g
        if k:  # nothing needs the gradient of the inputs
            g = g @ weights[k].T
    return grads, float(np.sum(loss_terms(loss, y, p)))


def new_state(optimizer: str, weights: list[np.ndarray]) -> dict:
    z = [np.zeros_like(w) for w in weights]
    if optimizer == "momentum":
        return {"v": z}
    if optimizer == "adabelief":
        return {"m": z, "s": [np.zeros_like(w) for w in weights], "t": 0}
    return {}


def update(optimizer: str, weights, grads, state: dict, lr: float) -> None:
    """Apply one update of ``optimizer`` in place (all gradients taken first)."""
    if optimizer == "sgd":
        for w, g in zip(weights, grads):
            w -= lr * g
    elif optimizer == "momentum":
        for k, (w, g) in enumerate(zip(weights, grads)):
            v = MOMENTUM_BETA * state["v"][k] + (1.0 - MOMENTUM_BETA) * g
            state["v"][k] = v
            w -= lr * v
    elif optimizer == "adabelief":
        state["t"] += 1
        t = state["t"]
        for k, (w, g) in enumerate(zip(weights, grads)):
            m = ADABELIEF_BETA1 * state["m"][k] + (1.0 - ADABELIEF_BETA1) * g
            s = ADABELIEF_BETA2 * state["s"][k] + (1.0 - ADABELIEF_BETA2) * (g - m) ** 2
            state["m"][k], state["s"][k] = m, s
            m_hat = m / (1.0 - ADABELIEF_BETA1 ** t)
            s_hat = s / (1.0 - ADABELIEF_BETA2 ** t)
            w -= lr * m_hat / (np.sqrt(s_hat) + ADABELIEF_EPS)
    else:
        raise ValueError(f"unknown optimizer {optimizer!r}")


# ------------------------------------------------- flat parameter vectors

def flatten(weights: list[np.ndarray], state: dict) -> np.ndarray:
    parts = [w.ravel() for w in weights]
    for key in ("v", "m", "s"):
        if key in state:
            parts += [a.ravel() for a in state[key]]
    parts.append(np.array([float(state.get("t", 0))]))
    return np.concatenate(parts)


def unflatten(vec: np.ndarray, shapes: list[tuple], optimizer: str):
    pos = 0

    def take():
        nonlocal pos
        out = []
        for s in shapes:
            k = s[0] * s[1]
            out.append(np.array(vec[pos:pos + k], dtype=float).reshape(s))
            pos += k
        return out
    weights = take()
    state = {}
    if optimizer == "momentum":
        state["v"] = take()
    elif optimizer == "adabelief":
        state["m"] = take()
        state["s"] = take()
    t = float(vec[pos])
    if optimizer == "adabelief":
        state["t"] = int(round(t))
    return weights, state


# ------------------------------------------------ stacked runs (same shape)
#
# Runs that share layer sizes, activations, loss, update rule and batch size
# see the same rows in the same order, so their weights can be stacked along
# a leading run axis and stepped together with batched matrix products. Copies
# that step through different rows stack along one more axis before it.


class Buffers(dict):
    """Arrays by purpose and shape that every step of a stack uses again.

    A step makes many arrays of a few hundred kB; taking fresh memory for each costs as much as its maths.
    """

    def __call__(self, name, shape: tuple, value: float | None = None) -> np.ndarray:
        found = self.get((name, shape))
        if found is None:
            found = self[name, shape] = np.empty(shape) if value is None else np.full(shape, value)
        return found


def layers(flat: np.ndarray, sizes) -> list[np.ndarray]:
    """Weight matrices ``(..., in, out)`` of each layer as views of flat weights ``(..., n)``."""
    out, pos = [], 0
    for i, o in zip(sizes, sizes[1:]):
        out.append(flat[..., pos:pos + i * o].reshape(*flat.shape[:-1], i, o))
        pos += i * o
    return out


def stacked_gradients(x, y, weights, acts, loss, n, grads, buffers: Buffers) -> np.ndarray:
    """Gradients for stacked weights ``(..., R, in, out)`` on rows ``x`` that the R runs share.

    ``x`` is ``(rows, in)``, or ``(..., 1, rows, in)`` with rows for each copy of the runs.
    Fills ``grads`` (shaped as ``weights``) and returns one loss sum per stacked run.
    """
    outs = [x]
    for k, (w, a) in enumerate(zip(weights, acts)):
        z = buffers(("out", k), (*w.shape[:-2], x.shape[-2], w.shape[-1]))
        np.matmul(outs[-1], w, out=z)
        if a == "relu":  # much faster against an array than against a number
            np.maximum(z, buffers("zeros", z.shape[-2:], 0.0), out=z)
        else:
            activate(a, z, out=z)
        outs.append(z)
    p = outs[-1]
    g = loss_gradient(loss, y, p, n)
    sums = np.sum(loss_terms(loss, y, p), axis=(-2, -1))
    for k in range(len(weights) - 1, -1, -1):
        a = outs[k + 1]  # not needed after this layer, so it holds the derivative
        if acts[k] == "relu":
            g *= np.greater(a, 0.0, out=a)
        elif acts[k] == "sigmoid":
            g *= a
            g *= np.subtract(1.0, a, out=a)
        else:
            g = activate_backward(acts[k], a, a, g)
        np.matmul(np.swapaxes(outs[k], -1, -2), g, out=grads[k])
        if k:
            back, turned = buffers(("back", k % 2), outs[k].shape), np.swapaxes(weights[k], -1, -2)
            g = (np.multiply if g.shape[-1] == 1 else np.matmul)(g, turned, out=back)
    return sums


def stacked_predict(x, weights, acts):
    out = x
    for w, a in zip(weights, acts):
        z = out @ w
        out = activate(a, z, out=z)
    return out


def stacked_update(optimizer: str, w, g, state: list, t, lr: np.ndarray, buffers: Buffers) -> None:
    """Update stacked flat weights ``(..., R, n)`` and their state in place, so all may be views.

    ``state`` holds the rule's averages in the order of :func:`flatten`; ``lr`` and the step number ``t`` are per run.
    """
    lr = lr[:, None]
    step = buffers((optimizer, "step"), w.shape)
    if optimizer == "sgd":
        w -= np.multiply(g, lr, out=step)
    elif optimizer == "momentum":
        v, = state
        v *= MOMENTUM_BETA
        v += np.multiply(g, 1.0 - MOMENTUM_BETA, out=step)
        w -= np.multiply(v, lr, out=step)
    elif optimizer == "adabelief":
        m, s = state
        t += 1
        at = t[..., None]
        m *= ADABELIEF_BETA1
        m += np.multiply(g, 1.0 - ADABELIEF_BETA1, out=step)
        np.subtract(g, m, out=step)
        step *= step
        step *= 1.0 - ADABELIEF_BETA2
        s *= ADABELIEF_BETA2
        s += step
        root = np.divide(s, 1.0 - ADABELIEF_BETA2 ** at, out=buffers((optimizer, "root"), w.shape))
        np.sqrt(root, out=root)
        root += ADABELIEF_EPS
        np.divide(m, 1.0 - ADABELIEF_BETA1 ** at, out=step)
        step *= lr
        step /= root
        w -= step
    else:
        raise ValueError(f"unknown optimizer {optimizer!r}")
