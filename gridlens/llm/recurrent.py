"""A gated recurrent language model in numpy, with an output softmax factored into classes."""

from __future__ import annotations

from itertools import accumulate

import numpy as np

CLASSES, WORDS_PER_CLASS, GROUPS = 32, 32, 8
#: Frequent words come first, class by class; then one symbol for each group of all other words.
FREQUENT = CLASSES * WORDS_PER_CLASS
SYMBOLS = FREQUENT + GROUPS
INPUT, STATE = 16, 24
#: States whose outputs are worked out at once.
STATES = 1 << 15

_SHAPES = {
    "embed": (SYMBOLS, INPUT), "enter": (INPUT, 3 * STATE), "bias": (3 * STATE,), "recur": (STATE, 3 * STATE),
    "to_class": (STATE, CLASSES + GROUPS), "class_bias": (CLASSES + GROUPS,),
    "to_word": (CLASSES, STATE, WORDS_PER_CLASS), "word_bias": (CLASSES, WORDS_PER_CLASS),
}
_SIZES = [int(np.prod(s)) for s in _SHAPES.values()]


def _views(flat: np.ndarray) -> dict[str, np.ndarray]:
    ends = [*accumulate(_SIZES)]
    return {name: flat[e - n : e].reshape(shape) for (name, shape), n, e in zip(_SHAPES.items(), _SIZES, ends, strict=True)}


def initial_weights(counts: np.ndarray) -> np.ndarray:
    """Small random weights whose biases give each symbol its share of ``counts``."""
    random = np.random.default_rng(7)
    flat = (random.standard_normal(sum(_SIZES)) * 0.1).astype(np.float32)
    view, counts = _views(flat), counts + 0.5
    words = counts[:FREQUENT].reshape(CLASSES, -1)
    view["bias"][:] = 0
    view["word_bias"][:] = np.log(words / words.sum(1, keepdims=True))
    view["class_bias"][:] = np.log(np.concatenate([words.sum(1), counts[FREQUENT:]]) / counts.sum())
    view["to_class"][:] *= 0.1
    view["to_word"][:] *= 0.1
    return flat


def _step(view: dict, entered: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """One gated step: the new state, and what its derivative needs."""
    back = state @ view["recur"]
    gates = np.tanh(0.5 * (entered[:, : 2 * STATE] + back[:, : 2 * STATE])) * 0.5 + 0.5
    keep, reset = gates[:, :STATE], gates[:, STATE:]
    new = np.tanh(entered[:, 2 * STATE :] + reset * back[:, 2 * STATE :])
    return new + keep * (state - new), back[:, 2 * STATE :], keep, reset, new


def _output(view: dict, states: np.ndarray, targets: np.ndarray, grads: dict | None = None):
    """Natural log probability of each target after its state; with ``grads``, also the states' gradient."""
    kind = np.where(targets < FREQUENT, targets // WORDS_PER_CLASS, targets - FREQUENT + CLASSES)
    rows = np.arange(len(targets))

    def softmax(s, weights, bias, at):
        logits = s @ weights + bias
        logits -= logits.max(1, keepdims=True)
        share = np.exp(logits)
        total = share.sum(1, keepdims=True)
        return logits[rows[: len(at)], at] - np.log(total[:, 0]), share, total

    def descend(share, total, at):
        share /= total
        share[rows[: len(at)], at] -= 1
        return share

    log, share, total = softmax(states, view["to_class"], view["class_bias"], kind)
    if grads:
        wrong = descend(share, total, kind)
        grads["to_class"] += states.T @ wrong
        grads["class_bias"] += wrong.sum(0)
        back = wrong @ view["to_class"].T
    order = np.argsort(kind.astype(np.int8), kind="stable")
    ends = np.cumsum(np.bincount(kind, minlength=CLASSES))
    for k in range(CLASSES):
        at = order[ends[k - 1] if k else 0 : ends[k]]
        if len(at):
            own, place = states[at], targets[at] - k * WORDS_PER_CLASS
            more, share, total = softmax(own, view["to_word"][k], view["word_bias"][k], place)
            log[at] += more
            if grads:
                wrong = descend(share, total, place)
                grads["to_word"][k] += own.T @ wrong
                grads["word_bias"][k] += wrong.sum(0)
                back[at] += wrong @ view["to_word"][k].T
    return (log, back) if grads else log


class Trainer:
    """Truncated backpropagation over parallel streams of symbols, with Adam steps."""

    def __init__(self, flat: np.ndarray, end: int, rate: float, window: int = 16):
        self.flat, self.end, self.rate, self.window = flat.copy(), end, rate, window
        self.mean, self.square, self.steps = np.zeros_like(flat), np.zeros_like(flat), 0

    def learn(self, symbols: np.ndarray, streams: int) -> None:
        """One pass over documents written one after another, each closed by the end symbol.

        The text is cut into equal streams that run side by side. The state goes on from window
        to window and starts anew with each document; gradients stop at the window's start.
        """
        length = (len(symbols) - 1) // streams
        if length < 1:
            return
        inputs = symbols[: length * streams].reshape(streams, length).T
        targets = symbols[1 : length * streams + 1].reshape(streams, length).T
        state = np.zeros((streams, STATE), np.float32)
        for a in range(0, length, self.window):
            state = self._window(inputs[a : a + self.window], targets[a : a + self.window], state)

    def _window(self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray) -> np.ndarray:
        view, gradient = _views(self.flat), np.zeros_like(self.flat)
        grads, flat_inputs = _views(gradient), inputs.ravel()
        embedded = view["embed"][flat_inputs]
        entered = (embedded @ view["enter"] + view["bias"]).reshape(*inputs.shape, -1)
        going_on = (inputs != self.end).astype(np.float32)[:, :, None]
        before, kept, states = [], [], np.empty((*inputs.shape, STATE), np.float32)
        for t in range(len(inputs)):
            before.append(state * going_on[t])
            state, *rest = _step(view, entered[t], before[t])
            kept.append(rest)
            states[t] = state
        _, back = _output(view, states.reshape(-1, STATE), targets.ravel(), grads)
        back, later = back.reshape(states.shape), np.zeros_like(state)
        into, recurrent = np.empty_like(entered), np.empty_like(entered)
        for t in reversed(range(len(inputs))):
            pull, (part, keep, reset, new) = back[t] + later, kept[t]
            into[t, :, 2 * STATE :] = pull * (1 - keep) * (1 - new * new)
            into[t, :, :STATE] = pull * (before[t] - new) * keep * (1 - keep)
            into[t, :, STATE : 2 * STATE] = into[t, :, 2 * STATE :] * part * reset * (1 - reset)
            recurrent[t] = into[t]
            recurrent[t, :, 2 * STATE :] *= reset
            later = (pull * keep + recurrent[t] @ view["recur"].T) * going_on[t]
        into = into.reshape(-1, 3 * STATE)
        grads["recur"] += np.concatenate(before).T @ recurrent.reshape(-1, 3 * STATE)
        grads["enter"] += embedded.T @ into
        grads["bias"] += into.sum(0)
        order = np.argsort(flat_inputs.astype(np.int16), kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(flat_inputs[order]) != 0))
        grads["embed"][flat_inputs[order][first]] += np.add.reduceat((into @ view["enter"].T)[order], first)
        self._descend(gradient / len(flat_inputs))
        return state

    def _descend(self, gradient: np.ndarray) -> None:
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient * gradient - self.square)
        scale = self.rate * np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        self.flat -= scale * self.mean / (np.sqrt(self.square) + 1e-8)


def log_likelihoods(flat: np.ndarray, symbols: np.ndarray, bounds: np.ndarray, end: int) -> np.ndarray:
    """Natural log probability of each whole document, the sum over all its symbols.

    Documents run side by side, the longest first, and drop out as they end; the state is
    carried on to the last symbol. Outputs are worked out for about STATES states at once,
    so that memory does not grow with the number of documents.
    """
    view, sizes = _views(flat), np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = bounds[:-1][order], sizes[order]
    total, state = np.zeros(len(order)), np.zeros((len(order), STATE), np.float32)
    entered = view["embed"] @ view["enter"] + view["bias"]
    last = np.full(len(order), end)
    open_ones = np.searchsorted(-sizes, -np.arange(int(sizes[0]) if len(sizes) else 0), "left")
    states, targets, owners, held = [], [], [], 0
    for t, n in enumerate(open_ones.tolist()):
        state = _step(view, entered[last[:n]], state[:n])[0]
        last = symbols[starts[:n] + t]
        states.append(state)
        targets.append(last)
        owners.append(np.arange(n))
        held += n
        if held >= STATES or t + 1 == len(open_ones):
            log = _output(view, np.concatenate(states), np.concatenate(targets))
            total += np.bincount(np.concatenate(owners), log, len(total))
            states, targets, owners, held = [], [], [], 0
    result = np.empty(len(order))
    result[order] = total
    return result
