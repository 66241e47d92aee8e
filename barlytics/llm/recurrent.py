"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Each word enters as a learned word vector next to the mean of its character
trigrams' vectors. Two recurrent passes, one in each direction, read a window of
words; attention weighs their states, and a linear layer gives the window's
logit. Vocabularies are hashed, so the parameters have a fixed size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from barlytics.llm import words

WINDOW = 32
#: Half a window, so that any phrase of up to WINDOW - STRIDE + 1 words stands whole in some window.
STRIDE = 16
HIDDEN = 8
WORD_SIZE, WORD_ROWS = 8, 1 << 14
CHAR_SIZE, CHAR_ROWS = 12, 1 << 13

Parameters = dict[str, np.ndarray]


@dataclass
class Windows:
    """Overlapping word windows of some texts.

    ``at`` numbers the distinct words of each window, with -1 after its end;
    ``text`` says which text a window comes from. ``word`` and ``grams`` are the
    table rows of each distinct word and of its trigrams, which ``begin`` delimits.
    """

    at: np.ndarray
    text: np.ndarray
    word: np.ndarray
    grams: np.ndarray
    begin: np.ndarray


def windows(texts: list[bytes]) -> Windows:
    """All overlapping windows of the texts; together they cover every word."""
    table = words.word_table(texts, words.ALPHANUMERIC)
    _, sample, code = np.unique(table.hash, return_index=True, return_inverse=True)
    n = table.counts()
    per_text = np.where(n > 0, 1 + np.maximum(0, -(-(n - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(n)), per_text)
    order = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    place = (table.first[text] + STRIDE * order)[:, None] + np.arange(WINDOW)
    inside = place < table.first[text + 1][:, None]
    at = np.where(inside, code[np.minimum(place, max(len(code) - 1, 0))] if len(code) else 0, -1).astype(np.int32)

    start, length = table.start[sample], (table.end - table.start)[sample]
    begin = np.cumsum(length) - length
    letter = np.arange(length.sum()) + np.repeat(start - begin, length)
    lower = table.buffer | np.where((table.buffer >= 65) & (table.buffer <= 90), 32, 0).astype(np.uint8)
    # The byte before a word is a separator of any kind; it is read as one start mark.
    before = np.where(letter == np.repeat(start, length), 1, lower[letter - 1]).astype(np.uint64)
    after = np.where(letter + 1 == np.repeat(start + length, length), 2, lower[letter + 1]).astype(np.uint64)
    grams = words.mix(before << np.uint64(16) | lower[letter].astype(np.uint64) << np.uint64(8) | after)
    return Windows(at, text, (table.hash[sample] % np.uint64(WORD_ROWS)).astype(np.int64), (grams % np.uint64(CHAR_ROWS)).astype(np.int64), begin)


def initial(seed: int = 7) -> Parameters:
    rng = np.random.default_rng(seed)
    size = WORD_SIZE + CHAR_SIZE
    draw = lambda scale, *shape: (rng.standard_normal(shape) * scale).astype(np.float32)
    return {
        "word": draw(0.05, WORD_ROWS, WORD_SIZE),
        "char": draw(0.3, CHAR_ROWS, CHAR_SIZE),
        "input": draw(size**-0.5, size, 2, 3 * HIDDEN),
        "bias": np.zeros((2, 1, 3 * HIDDEN), np.float32),
        "state": draw(HIDDEN**-0.5, 2, HIDDEN, 3 * HIDDEN),
        "attention": draw(0.3, 2 * HIDDEN),
        "output": draw(0.3, 2 * HIDDEN),
        "offset": np.full(1, -1.0, np.float32),
    }


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _word_inputs(p: Parameters, w: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of the distinct words, and their trigram counts."""
    count = np.diff(np.append(w.begin, len(w.grams)))[:, None].astype(np.float32)
    mean = np.add.reduceat(p["char"][w.grams], w.begin, axis=0) / count
    return np.concatenate([p["word"][w.word], mean], axis=1), count


def _projected(p: Parameters, vectors: np.ndarray) -> list[np.ndarray]:
    """What each distinct word adds to the gates of either direction; a column per word."""
    return [np.ascontiguousarray((vectors @ p["input"][:, side] + p["bias"][side]).T) for side in (0, 1)]


def _transition(p: Parameters) -> np.ndarray:
    """Both directions' state matrices as blocks of one, so that a step is one product."""
    block = np.zeros((2, 3 * HIDDEN, 2, HIDDEN), p["state"].dtype)
    for side in (0, 1):
        block[side, :, side] = p["state"][side].T
    return block.reshape(6 * HIDDEN, 2 * HIDDEN)


def _passes(p: Parameters, projected: list[np.ndarray], at: np.ndarray, keep: list | None = None):
    """States of both directions for the given windows, attention and logits; a column per window.

    Results go into the same arrays at every step, as new ones cost more than
    the arithmetic, unless ``keep`` collects them for the way back.
    """
    size, kind = len(at), projected[0].dtype
    transition = _transition(p)
    states = np.empty((WINDOW, 2, HIDDEN, size), kind)
    at = np.ascontiguousarray(at.T)
    h = np.zeros((2, HIDDEN, size), kind)
    full = at.min(axis=1) >= 0
    for t in range(WINDOW):
        if t == 0 or keep is not None:
            x, u = np.empty((2, 3, HIDDEN, size), kind), np.empty((2, 3, HIDDEN, size), kind)
            gates, n, move = np.empty((2, 2, HIDDEN, size), kind), np.empty_like(h), np.empty_like(h)
        for side, column in ((0, at[t]), (1, at[WINDOW - 1 - t])):
            projected[side].take(column, axis=1, mode="clip", out=x[side].reshape(3 * HIDDEN, size))
        np.matmul(transition, h.reshape(2 * HIDDEN, size), out=u.reshape(6 * HIDDEN, size))
        np.add(x[:, :2], u[:, :2], out=gates)
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        np.multiply(gates[:, 1], u[:, 2], out=n)
        n += x[:, 2]
        np.tanh(n, out=n)
        np.subtract(1, gates[:, 0], out=move)
        if not (full[t] and full[WINDOW - 1 - t]):
            move *= (np.stack([at[t], at[WINDOW - 1 - t]]) >= 0)[:, None]
        if keep is not None:
            keep.append((h, gates, n, u[:, 2], move))
            h = h.copy()
        step = x[:, 2]
        np.subtract(n, h, out=step)
        step *= move
        h += step
        states[t, 0] = h[0]
        states[WINDOW - 1 - t, 1] = h[1]
    states = states.reshape(WINDOW, 2 * HIDDEN, size)
    energy = np.where(at >= 0, p["attention"] @ states, -np.inf)
    weight = np.exp(energy - energy.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tb,thb->hb", weight, states)
    return states, weight, pooled, p["output"] @ pooled + p["offset"]


def logits(p: Parameters, w: Windows, batch: int = 512) -> np.ndarray:
    """One logit per window, in batches that fit a processor's cache."""
    if not len(w.at):
        return np.zeros(0, np.float32)
    projected = _projected(p, _word_inputs(p, w)[0])
    return np.concatenate([_passes(p, projected, w.at[a : a + batch])[-1] for a in range(0, len(w.at), batch)])


def gradients(p: Parameters, w: Windows, rows: np.ndarray, target: np.ndarray, importance: np.ndarray) -> tuple[float, Parameters]:
    """Weighted mean logistic loss of some windows and its derivative by every parameter."""
    steps: list = []
    vectors, count = _word_inputs(p, w)
    at = w.at[rows]
    states, weight, pooled, logit = _passes(p, _projected(p, vectors), at, steps)
    share = (importance / importance.sum()).astype(np.float32)
    loss = float(np.sum(share * (np.logaddexp(0, logit) - target * logit)))
    d_logit = share * (_sigmoid(logit) - target)
    g = {"offset": np.array([d_logit.sum()], np.float32), "output": pooled @ d_logit}
    d_weight = np.einsum("h,thb->tb", p["output"], states) * d_logit
    d_energy = weight * (d_weight - np.sum(weight * d_weight, axis=0))
    g["attention"] = np.einsum("tb,thb->h", d_energy, states)
    d_states = weight[:, None] * (p["output"][:, None] * d_logit) + d_energy[:, None] * p["attention"][:, None]

    transition = _transition(p)
    d_transition = np.zeros_like(transition)
    d_projected = np.zeros((2, len(w.word), 3 * HIDDEN), np.float32)
    d_states = d_states.reshape(WINDOW, 2, HIDDEN, len(rows))
    d_h = np.zeros((2, HIDDEN, len(rows)), states.dtype)
    d_x = np.empty((2, 3, HIDDEN, len(rows)), states.dtype)
    for t in range(WINDOW - 1, -1, -1):
        h, gates, n, un, move = steps[t]
        z, r = gates[:, 0], gates[:, 1]
        d_h = d_h + np.stack([d_states[t, 0], d_states[WINDOW - 1 - t, 1]])
        d_n = d_h * move * (1 - n * n)
        d_x[:, 0] = d_h * move * z * (h - n)
        d_x[:, 1] = d_n * un * r * (1 - r)
        d_x[:, 2] = d_n
        for side, column in ((0, at[:, t]), (1, at[:, WINDOW - 1 - t])):
            use = column >= 0
            np.add.at(d_projected[side], column[use], d_x[side].reshape(3 * HIDDEN, -1).T[use])
        d_x[:, 2] *= r
        d_u = d_x.reshape(6 * HIDDEN, -1)
        d_transition += d_u @ h.reshape(2 * HIDDEN, -1).T
        d_h = d_h * (1 - move) + (transition.T @ d_u).reshape(d_h.shape)
    blocks = d_transition.reshape(2, 3 * HIDDEN, 2, HIDDEN)
    g["state"] = np.stack([blocks[side, :, side].T for side in (0, 1)])
    g["bias"] = d_projected.sum(axis=1, keepdims=True)
    g["input"] = np.stack([vectors.T @ d_projected[side] for side in (0, 1)], axis=1)
    d_vectors = sum(d_projected[side] @ p["input"][:, side].T for side in (0, 1))
    used = np.flatnonzero(np.abs(d_vectors).sum(axis=1) > 0)
    g["word"] = np.zeros_like(p["word"])
    np.add.at(g["word"], w.word[used], d_vectors[used, :WORD_SIZE])
    lengths = count[used, 0].astype(np.int64)
    places = np.arange(lengths.sum()) + np.repeat(w.begin[used] - (np.cumsum(lengths) - lengths), lengths)
    g["char"] = np.zeros_like(p["char"])
    np.add.at(g["char"], w.grams[places], np.repeat(d_vectors[used, WORD_SIZE:] / count[used], lengths, axis=0))
    return loss, g


def fit(texts: list[bytes], toxic: np.ndarray, epochs: int = 10, rate: float = 0.01) -> Parameters:
    """Train on texts of which a whole one is labelled, while what marks it may stand in one window.

    In each epoch a marked text gives its highest-scoring window as an example
    (all windows in the first), and an unmarked text its highest-scoring one and
    a random one. The rarer class weighs more. Small samples take small batches.
    """
    rng = np.random.default_rng(11)
    p = initial()
    w = windows(texts)
    first, second = {k: np.zeros_like(v) for k, v in p.items()}, {k: np.zeros_like(v) for k, v in p.items()}
    step = 0
    for epoch in range(epochs):
        if epoch == 0:
            rows = rng.permutation(len(w.at))
            positive = rows[toxic[w.text[rows]] == 1]
            negative = rows[toxic[w.text[rows]] == 0][: 2 * len(positive) + 512]
        else:
            score = logits(p, w)
            by_score = np.lexsort((-score, w.text))
            tops = by_score[np.unique(w.text[by_score], return_index=True)[1]]
            positive = tops[toxic[w.text[tops]] == 1]
            others = np.flatnonzero(toxic[w.text] == 0)
            negative = np.union1d(tops[toxic[w.text[tops]] == 0], rng.choice(others, min(len(others), len(tops)), replace=False))
        rows = rng.permutation(np.concatenate([positive, negative]))
        batch = int(np.clip(len(rows) // 16, 32, 512))
        target = toxic[w.text[rows]].astype(np.float32)
        importance = np.where(target == 1, len(negative) / max(len(positive), 1), 1.0) ** (0.5 if epoch else 1)
        for a in range(0, len(rows), batch):
            step += 1
            part = slice(a, a + batch)
            _, g = gradients(p, *_narrowed(w, rows[part]), target[part], importance[part])
            for k, d in g.items():
                first[k] += 0.1 * (d - first[k])
                second[k] += 0.001 * (d * d - second[k])
                pace = rate * (1 - 0.9 * epoch / epochs)
                p[k] = p[k] - pace * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return p


def _narrowed(w: Windows, rows: np.ndarray) -> tuple[Windows, np.ndarray]:
    """The given windows with only the distinct words that they use."""
    used, local = np.unique(w.at[rows], return_inverse=True)
    local = local.reshape(-1, WINDOW)
    if used[0] < 0:
        used, local = used[1:], local - 1
    lengths = np.diff(np.append(w.begin, len(w.grams)))[used]
    begin = np.cumsum(lengths) - lengths
    places = np.arange(lengths.sum()) + np.repeat(w.begin[used] - begin, lengths)
    return Windows(local, w.text[rows], w.word[used], w.grams[places], begin), np.arange(len(rows))
