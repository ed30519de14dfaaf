"""Toxicity scores from a small recurrent network over overlapping windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.words import text_blocks

#: Words in a window and between the starts of two windows.
WINDOW, STRIDE = 32, 24
#: Sizes of the inputs and of the state in each direction.
INPUT, STATE = 16, 8
#: Rows of the shared table of input vectors: hashed words, then hashed character trigrams.
WORD_ROWS, TRIGRAM_ROWS = 8192, 4096
#: Windows of the first, coarse epochs.
COARSE_WINDOWS = 12_000


def split_words(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct lower-case words of some texts, the number of each word in turn, and
    where each text starts in them (one entry more than texts)."""
    column = pc.utf8_trim(pc.replace_substring_regex(pc.utf8_lower(pa.array(texts, pa.large_string())), r"[^\pL\pN]+", " "), " ")
    words = pc.split_pattern(column, " ")
    coded = words.flatten().dictionary_encode()
    return coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy(), words.offsets.to_numpy()


def windows(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words of all windows (-1: past the end of the text), each
    sharing WINDOW - STRIDE words with the next, and the text of each window."""
    sizes = np.diff(starts)
    count = np.maximum(-(-(sizes - WINDOW) // STRIDE), 0) + 1
    of = np.repeat(np.arange(len(sizes)), count)
    begin = starts[of] + STRIDE * (np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count))
    at = begin[:, None] + np.arange(WINDOW)
    return np.where(at < starts[of + 1][:, None], at, -1), of


def _rows(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The table row of each word, the rows of all their trigrams and their number by word."""
    marked = [f"<{w or '-'}>" for w in words]
    size = np.array([len(m) for m in marked], np.int64)
    code = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32).astype(np.uint64)
    start = np.cumsum(size) - size
    place = np.arange(len(code)) - np.repeat(start, size)
    prime = np.uint64(0x9E3779B97F4A7C15)
    powers = np.cumprod(np.full(size.max(initial=1), prime))
    whole = np.add.reduceat(code * powers[place], start) if len(code) else code
    three = (code[:-2] * prime + code[1:-1]) * prime + code[2:] if len(code) else code
    three = three[place[:-2] < np.repeat(size - 2, size)[:-2]] if len(code) else code
    bits = np.uint64(40)
    return (((whole * prime) >> bits) % np.uint64(WORD_ROWS)).astype(np.int64), (
        WORD_ROWS + ((three * prime) >> bits) % np.uint64(TRIGRAM_ROWS)).astype(np.int64), size - 2


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class WindowNetwork:
    """A bidirectional gated recurrent network with attention pooling. A word enters as
    the vector of the word plus the mean vector of its character trigrams."""

    def __init__(self):
        rng = np.random.default_rng(11)
        shapes = {"table": (WORD_ROWS + TRIGRAM_ROWS, INPUT), "in0": (INPUT, 3 * STATE), "in1": (INPUT, 3 * STATE),
                  "state0": (STATE, 3 * STATE), "state1": (STATE, 3 * STATE), "bias0": (3 * STATE,), "bias1": (3 * STATE,),
                  "look": (2 * STATE,), "out": (2 * STATE,), "base": (1,)}
        self.p = {k: (rng.standard_normal(s) * (0.3 if len(s) > 1 else 0.1)).astype(np.float32) for k, s in shapes.items()}
        self.steps, self.means = 0, {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}

    def vectors(self, words: list[str]) -> tuple[np.ndarray, tuple]:
        """Input vectors of words; the last row, for no word, is zero."""
        word, flat, size = _rows(words)
        out = np.zeros((len(words) + 1, INPUT), np.float32)
        if len(flat):
            out[:-1] = self.p["table"][word] + np.add.reduceat(self.p["table"][flat], np.cumsum(size) - size) / size[:, None]
        return out, (word, flat, size)

    def _direction(self, side: int, inputs: np.ndarray, at: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        state, states, kept = np.zeros((len(at), STATE), np.float32), np.empty((WINDOW, len(at), STATE), np.float32), []
        weights, there = self.p[f"state{side}"], (at >= 0).astype(np.float32)
        for t in range(WINDOW)[::-1 if side else 1]:
            given, own = inputs[at[:, t]], state @ weights
            gates = _sigmoid(given[:, :2 * STATE] + own[:, :2 * STATE])
            z, r = gates[:, :STATE], gates[:, STATE:]
            new = np.tanh(given[:, 2 * STATE:] + r * own[:, 2 * STATE:])
            before, live = state, there[:, t, None]
            state = before + live * (1 - z) * (new - before)
            states[t] = state
            if keep:
                kept.append((t, before, z, r, new, own[:, 2 * STATE:], live))
        return states, kept

    def forward(self, vectors: np.ndarray, at: np.ndarray, keep: bool = False):
        """The logit of each window of word numbers ``at`` (-1: none)."""
        sides = [self._direction(s, vectors @ self.p[f"in{s}"] + self.p[f"bias{s}"], at, keep) for s in (0, 1)]
        states = np.concatenate([s for s, _ in sides], axis=2)
        weight = np.where(at.T >= 0, states @ self.p["look"], -1e9)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("twh,tw->wh", states, weight)
        logits = pooled @ self.p["out"] + self.p["base"]
        return (logits, states, weight, pooled, [k for _, k in sides]) if keep else logits

    def learn(self, vectors: np.ndarray, parts: tuple, at: np.ndarray, y: np.ndarray, rate: float) -> None:
        """One step of Adam on the log loss of some windows."""
        logits, states, weight, pooled, kept = self.forward(vectors, at, True)
        g, error = {}, ((_sigmoid(logits) - y) / len(y)).astype(np.float32)
        g["out"], g["base"] = pooled.T @ error, error.sum(keepdims=True)
        to_pooled = error[:, None] * self.p["out"]
        to_weight = np.einsum("twh,wh->tw", states, to_pooled)
        to_look = weight * (to_weight - (weight * to_weight).sum(axis=0))
        g["look"] = np.einsum("twh,tw->h", states, to_look)
        to_states = weight[..., None] * to_pooled + to_look[..., None] * self.p["look"]
        to_vectors = np.zeros_like(vectors)
        for side in (0, 1):
            carried, g_state = np.zeros((len(y), STATE), np.float32), np.zeros_like(self.p[f"state{side}"])
            g_in, weights = np.zeros((len(vectors), 3 * STATE), np.float32), self.p[f"state{side}"]
            for t, before, z, r, new, own, live in reversed(kept[side]):
                carried = carried + to_states[t, :, side * STATE:(side + 1) * STATE]
                moved = carried * live
                to_new = moved * (1 - z) * (1 - new * new)
                to_z, to_r = moved * (before - new) * z * (1 - z), to_new * own * r * (1 - r)
                to_own = np.concatenate([to_z, to_r, to_new * r], axis=1)
                g_state += before.T @ to_own
                np.add.at(g_in, at[:, t], np.concatenate([to_z, to_r, to_new], axis=1))
                carried = carried - moved * (1 - z) + to_own @ weights.T
            g_in[-1] = 0
            g[f"state{side}"], g[f"bias{side}"], g[f"in{side}"] = g_state, g_in.sum(axis=0), vectors.T @ g_in
            to_vectors += g_in @ self.p[f"in{side}"].T
        word, flat, size = parts
        g["table"] = np.zeros_like(self.p["table"])
        np.add.at(g["table"], word, to_vectors[:-1])
        np.add.at(g["table"], flat, np.repeat(to_vectors[:-1] / size[:, None], size, axis=0))
        self.steps += 1
        for name, value in g.items():
            mean, square = self.means[name]
            mean += 0.1 * (value - mean)
            square += 0.01 * (value * value - square)
            self.p[name] -= rate * mean / (1 - 0.9 ** self.steps) / (np.sqrt(square / (1 - 0.99 ** self.steps)) + 1e-8)


def _tops(logits: np.ndarray, of: np.ndarray) -> np.ndarray:
    """The window with the highest logit of each text."""
    order = np.lexsort((-logits, of))
    return order[np.flatnonzero(np.diff(of[order], prepend=-1))]


def fit_network(texts: list[str], labels: np.ndarray, steps: int = 200, batch: int = 64) -> tuple[WindowNetwork, float]:
    """A network trained on labelled texts and the share of label 1. First all windows
    take the label of their text; then each text speaks through its highest window
    only, so a long text with one toxic passage teaches that passage, for at least
    about ``steps`` steps."""
    network, rng = WindowNetwork(), np.random.default_rng(5)
    words, codes, starts = split_words(texts)
    places, of = windows(starts)
    at = np.where(places >= 0, np.append(codes, -1)[places], -1)
    filled = at[:, 0] >= 0
    at, of = at[filled], of[filled]
    share = float(labels.mean()) if len(labels) else 0.0
    if not 0 < share < 1 or not len(at):
        return network, share
    for epoch in range(2 + max(6, -(-steps * batch // len(texts)))):
        if epoch < 2:
            chosen = rng.permutation(len(at))[:COARSE_WINDOWS]
        else:
            chosen = rng.permutation(_tops(network.forward(network.vectors(words)[0], at), of))
        for i in range(0, len(chosen), batch):
            own = chosen[i:i + batch]
            used, local = np.unique(at[own], return_inverse=True)
            local = local.reshape(len(own), WINDOW) - (used[0] < 0)
            vectors, parts = network.vectors([words[u] for u in used if u >= 0])
            network.learn(vectors, parts, local, labels[of[own]].astype(np.float32), 0.01)
    return network, share


def score_texts(network: WindowNetwork, share: float, texts: list[str]) -> np.ndarray:
    """The score of each text: that of its highest window, or ``share`` without words."""
    words, codes, starts = split_words(texts)
    places, of = windows(starts)
    at = np.where(places >= 0, np.append(codes, -1)[places], -1)
    logits = network.forward(network.vectors(words)[0], at)
    top = _tops(logits, of)
    return np.where(at[top, 0] >= 0, _sigmoid(logits[top]), share).astype(float)


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 2000, key: str = "doc_id", text: str = "text",
                   label: str = "toxic") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher: more likely toxic) of every document.

    The network learns on the driver from about ``sample`` labelled documents at most,
    chosen by a hash of their key. Then every window of every whole text is scored.
    Texts without words, null ones too, score the share of toxic labels (0 without
    labels); repeated rows each give a row.
    """
    labels = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("key"), F.col(label).alias("label"))
    part = min(1.0, sample / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < int(part * 1_000_000))
    known = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key").orderBy("key").collect()
    network, share = fit_network([r.text or "" for r in known], np.array([r.label == 1 for r in known], float))
    shared = docs.sparkSession.sparkContext.broadcast((network.p, share))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = WindowNetwork()
        worker.p, base = shared.value
        for keys, texts in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(score_texts(worker, base, texts))], [key, "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, score double")
