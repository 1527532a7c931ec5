"""A gated recurrent language model in numpy: training by truncated backpropagation, and the likelihood of whole texts.

Words are numbers by falling frequency. The output softmax is factored: first the class of the next word, then the word
among the ``CLASS_WORDS`` of its class. All words beyond the vocabulary are one last class, which has no words of its own.
"""

from __future__ import annotations

from heapq import heapreplace
from operator import itemgetter

import numpy as np

CLASSES, CLASS_WORDS = 32, 64
VOCABULARY = CLASSES * CLASS_WORDS
#: The number of every word beyond the vocabulary.
RARE = VOCABULARY
#: The number of the end of a text, which also stands before its first word.
END = 0
EMBEDDED, HIDDEN = 16, 24
#: Gradients reach back so many words; the state goes on from one window to the next.
WINDOW = 24
#: Words are learned from in so many lanes at once, or in fewer if that makes less than ``LEAST_WINDOWS`` windows.
LANES, LEAST_WINDOWS = 192, 64
#: Texts are scored in so many lanes side by side, in windows of so many words, whose numbers fit the cache of a core.
SCORED_LANES, SCORED_WINDOW = 256, 64
#: So many words are predicted at once, whose choices fit the cache of a core.
CHOSEN = 1024
RATE, DECAYS = 0.01, (0.9, 0.99)

Model = dict[str, np.ndarray]
SHAPES = {
    "embedding": (VOCABULARY + 1, EMBEDDED),
    "input": (EMBEDDED, 3 * HIDDEN),
    "gate_bias": (3 * HIDDEN,),
    "state": (HIDDEN, 3 * HIDDEN),
    "class": (HIDDEN, CLASSES + 1),
    "class_bias": (CLASSES + 1,),
    "word": (CLASSES, HIDDEN, CLASS_WORDS),
    "word_bias": (CLASSES, CLASS_WORDS),
}


def start_model(counts: np.ndarray, rare: int) -> Model:
    """A model that gives each word its frequency, whatever came before. ``counts`` are those of the vocabulary."""
    rng = np.random.default_rng(5)
    words = np.ones(VOCABULARY)
    words[: len(counts)] += counts
    words = words.reshape(CLASSES, CLASS_WORDS)
    masses = np.append(words.sum(axis=1), rare + 1)
    model = {name: rng.normal(0, 0.2, shape).astype(np.float32) for name, shape in SHAPES.items()}
    model["gate_bias"][:] = 0
    model["class"][:] = 0
    model["word"][:] = 0
    model["class_bias"] = np.log(masses / masses.sum()).astype(np.float32)
    model["word_bias"] = np.log(words / words.sum(axis=1, keepdims=True)).astype(np.float32)
    return model


def to_vector(model: Model) -> np.ndarray:
    return np.concatenate([model[name].ravel() for name in SHAPES])


def from_vector(values: np.ndarray) -> Model:
    ends = np.cumsum([int(np.prod(shape)) for shape in SHAPES.values()])[:-1]
    return {name: part.reshape(shape) for (name, shape), part in zip(SHAPES.items(), np.split(values, ends), strict=True)}


def sigmoid(values: np.ndarray) -> np.ndarray:
    """The logistic function; ``values`` is overwritten."""
    np.negative(values, out=values)
    np.exp(values, out=values)
    values += 1
    return np.divide(1, values, out=values)


def by_gate(values: np.ndarray) -> np.ndarray:
    """The columns of the keep gate, of the reset gate and of the new state, each as a table without gaps."""
    return np.ascontiguousarray(values.reshape(len(values), 3, HIDDEN).swapaxes(0, 1))


def word_inputs(model: Model) -> np.ndarray:
    """What each word adds to the gates of the step after it, by gate."""
    return by_gate(model["embedding"] @ model["input"] + model["gate_bias"])


def step(weights: np.ndarray, inputs: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
    """The next state, and what its gradient needs. ``weights``, those of the state, and ``inputs`` are by gate."""
    recurrent = state @ weights
    keep, reset = sigmoid(inputs[:2] + recurrent[:2])
    new = reset * recurrent[2]
    new += inputs[2]
    np.tanh(new, out=new)
    after = state - new
    after *= keep
    after += new
    return after, (state, keep, reset, new, recurrent[2])


def choose(weights: np.ndarray, states: np.ndarray, chosen: np.ndarray, gradient: np.ndarray | None = None, back: np.ndarray | None = None) -> np.ndarray:
    """The log-probability of the chosen column of ``weights`` given each state; gradients of the loss are added to the last two.

    Each state ends with a one, which the last row of ``weights`` is the bias for. ``CHOSEN`` states are handled at once, in
    columns, so that sums over the choices run along rows.
    """
    logs = np.empty(len(chosen), dtype=states.dtype)
    ones = np.ones(weights.shape[1], dtype=states.dtype)
    for first in range(0, len(chosen), CHOSEN):
        part = slice(first, first + CHOSEN)
        held, picked = states[part], (chosen[part], np.arange(len(chosen[part])))
        values = weights.T @ held.T
        most = values.max(axis=0)
        if max(most.max(), -most.min()) > 50:  # beyond the range of exp in single precision otherwise
            values -= most
        found = values[picked]
        np.exp(values, out=values)
        sums = ones @ values
        logs[part] = found - np.log(sums)
        if gradient is not None:
            values *= 1 / sums
            values[picked] -= 1
            gradient += (values @ held).T
            back[part] += values.T @ weights[:-1].T
    return logs


def predict(model: Model, states: np.ndarray, words: np.ndarray, gradients: Model | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log-probability of each word given the state before it; with ``gradients``, those of the loss are added there.

    Returns the gradient with respect to the states as well.
    """
    order = np.argsort((words // CLASS_WORDS).astype(np.uint8), kind="stable")
    words = words.take(order)
    classes = words // CLASS_WORDS
    inner = words - classes * CLASS_WORDS
    bounds = np.searchsorted(classes, np.arange(CLASSES + 1))
    held = np.ones((len(words), HIDDEN + 1), dtype=states.dtype)
    held[:, :HIDDEN] = states.take(order, axis=0)
    of_class = np.vstack([model["class"], model["class_bias"]])
    of_word = np.concatenate([model["word"], model["word_bias"][:, None]], axis=1)
    if gradients is None:
        to_class, to_word, slopes = None, [None] * CLASSES, None
    else:
        to_class, to_word, slopes = np.zeros_like(of_class), np.zeros_like(of_word), np.zeros_like(states)
    logs = choose(of_class, held, classes, to_class, slopes)
    for each in range(CLASSES):
        members = slice(bounds[each], bounds[each + 1])
        if members.start < members.stop:
            logs[members] += choose(of_word[each], held[members], inner[members], to_word[each], None if slopes is None else slopes[members])
    found = np.empty_like(logs)
    found[order] = logs
    if gradients is None:
        return found, None
    gradients["class"] += to_class[:-1]
    gradients["class_bias"] += to_class[-1]
    gradients["word"] += to_word[:, :-1]
    gradients["word_bias"] += to_word[:, -1]
    back = np.empty_like(slopes)
    back[order] = slopes
    return found, back


def window_gradients(model: Model, before: np.ndarray, words: np.ndarray, state: np.ndarray) -> tuple[Model, np.ndarray, float]:
    """Gradients of the summed loss over a window, the state after it, and the loss.

    ``before`` and ``words`` have a row for each step and a column for each lane. A text starts with an empty state.
    """
    gradients = {name: np.zeros(shape, dtype=np.float32) for name, shape in SHAPES.items()}
    inputs, weights = word_inputs(model), by_gate(model["state"])
    goes_on = (before != END).astype(state.dtype)[:, :, None]
    states, kept = [], []
    for at in range(len(words)):
        state, held = step(weights, inputs.take(before[at], axis=1), state * goes_on[at])
        states.append(state)
        kept.append(held)
    found, back = predict(model, np.concatenate(states), words.ravel(), gradients)
    back = back.reshape(len(words), -1, HIDDEN)
    to_gates = np.empty((*before.shape, 3 * HIDDEN), dtype=back.dtype)
    to_news, carried = np.empty_like(back), np.zeros_like(state)
    for at in reversed(range(len(words))):
        earlier, keep, reset, new, recurrent = kept[at]
        ahead = carried + back[at]
        passed = ahead * keep
        to_new = ahead - passed
        to_new *= 1 - new * new
        to_recurrent = to_new * reset
        to_gates[at, :, :HIDDEN] = (earlier - new) * passed * (1 - keep)
        to_gates[at, :, HIDDEN : 2 * HIDDEN] = to_recurrent * recurrent * (1 - reset)
        to_gates[at, :, 2 * HIDDEN :] = to_recurrent
        to_news[at] = to_new
        carried = (passed + to_gates[at] @ model["state"].T) * goes_on[at]
    flat = to_gates.reshape(-1, 3 * HIDDEN)
    gradients["state"] += np.concatenate([held[0] for held in kept]).T @ flat
    to_gates[:, :, 2 * HIDDEN :] = to_news  # the inputs of the new state do not pass the reset gate
    before = before.ravel()
    gradients["input"] += model["embedding"].take(before, axis=0).T @ flat
    gradients["gate_bias"] += np.ones(len(flat), dtype=flat.dtype) @ flat
    order = np.argsort(before.astype(np.uint16), kind="stable")
    before = before.take(order)
    firsts = np.flatnonzero(np.diff(before, prepend=-1))
    gradients["embedding"][before[firsts]] = np.add.reduceat((flat @ model["input"].T).take(order, axis=0), firsts)
    return gradients, state, -float(found.sum())


class Trainer:
    """Adjusts a model to streams of words, each text followed by ``END``."""

    def __init__(self, model: Model) -> None:
        self.values = to_vector(model)
        self.means, self.squares, self.steps = np.zeros_like(self.values), np.zeros_like(self.values), 0

    def learn(self, words: np.ndarray) -> None:
        """Read the words in up to ``LANES`` equal lanes, window by window. Less than a word a lane is left over."""
        if not len(words):
            return
        lanes = min(LANES, max(1, len(words) // (WINDOW * LEAST_WINDOWS)))
        length = len(words) // lanes
        before = np.concatenate([[END], words[:-1]])
        targets, before = (part[: lanes * length].reshape(lanes, length).T for part in (words, before))
        state = np.zeros((lanes, HIDDEN), dtype=np.float32)
        for first in range(0, length, WINDOW):
            window = slice(first, first + WINDOW)
            gradients, state, _ = window_gradients(from_vector(self.values), before[window], targets[window], state)
            self.adjust(to_vector(gradients) / targets[window].size)

    def adjust(self, gradient: np.ndarray) -> None:
        self.steps += 1
        gradient *= min(1, 1 / max(1e-9, float(np.sqrt(gradient @ gradient))))
        for moments, values, decay in ((self.means, gradient, DECAYS[0]), (self.squares, gradient * gradient, DECAYS[1])):
            moments += (1 - decay) * (values - moments)
        mean, square = (moments / (1 - decay**self.steps) for moments, decay in zip((self.means, self.squares), DECAYS, strict=True))
        self.values -= RATE * mean / (np.sqrt(square) + 1e-6)


def score_texts(model: Model, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Natural log-likelihood of each whole text; ``starts`` has the end of all words as last entry.

    Texts are read side by side in lanes of about equal length, one after another in each lane.
    """
    lengths = np.diff(starts)
    lanes = [(0, lane) for lane in range(min(SCORED_LANES, len(lengths)))]
    lane_of = np.empty(len(lengths), dtype=np.int64)
    for text in np.argsort(-lengths, kind="stable").tolist():
        filled, lane = lanes[0]
        lane_of[text] = lane
        heapreplace(lanes, (filled + int(lengths[text]), lane))
    sizes = np.array([filled for filled, _ in sorted(lanes, key=itemgetter(1))], dtype=np.int64)
    longest_first = np.argsort(-sizes, kind="stable")
    order = np.argsort(np.argsort(longest_first)[lane_of], kind="stable")
    firsts = np.cumsum(lengths[order]) - lengths[order]
    words = words.take(np.arange(len(words)) + np.repeat(starts[:-1][order] - firsts, lengths[order]))
    before = np.concatenate([[END], words[:-1]])
    before[firsts] = END
    scores = np.empty(len(order))
    scores[order] = np.add.reduceat(_read_lanes(model, before, words, sizes[longest_first]), firsts)
    return scores


def _read_lanes(model: Model, before: np.ndarray, words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The log-likelihood of each word. Lanes of ``sizes`` words, which do not grow, follow one another in ``words``."""
    inputs, weights = word_inputs(model), by_gate(model["state"])
    state = np.zeros((len(sizes), HIDDEN), dtype=np.float32)
    firsts, longest = np.cumsum(sizes) - sizes, int(sizes.max(initial=0))
    active = np.searchsorted(-sizes, -np.arange(longest), side="left")
    logs = np.empty(len(words))
    for begin in range(0, longest, SCORED_WINDOW):
        states, places = [], []
        for at in range(begin, min(begin + SCORED_WINDOW, longest)):
            place = firsts[: active[at]] + at
            previous = before.take(place)
            state = state[: len(place)] * (previous != END)[:, None]
            state, _ = step(weights, inputs.take(previous, axis=1), state)
            states.append(state)
            places.append(place)
        place = np.concatenate(places)
        logs[place], _ = predict(model, np.concatenate(states), words.take(place))
    return logs
