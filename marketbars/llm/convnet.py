"""A small convolutional text classifier in numpy.

A text is a sequence of items, characters or words.  An item is one or more symbols,
whose embeddings are added up; symbol 0 stands for nothing.  Filters of several
widths slide over the items, each filter's largest answer in the text is kept, and a
logistic output weighs those.  Only the place of a filter's largest answer learns
from a text, so training touches few rows.
"""

from __future__ import annotations

import copy

import numpy as np

from .arrays import starts_of


def join_texts(texts: list[np.ndarray], gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts, each a matrix with one row of symbols for each item, below each other
    with ``gap`` rows of padding after each; and their starts."""
    starts = starts_of(np.array([len(t) + gap for t in texts], np.int64))
    out = np.zeros((starts[-1], texts[0].shape[1]), np.int32)
    for text, start in zip(texts, starts):
        out[start:start + len(text)] = text
    return out, starts


class ConvNet:
    def __init__(self, symbols: int, dim: int = 8, filters: int = 12, widths: tuple[int, ...] = (1, 2, 3), seed: int = 7):
        random = np.random.default_rng(seed)
        self.widths, self.gap = widths, max(widths)
        self.embed = random.normal(0, 0.3, (symbols, dim)).astype(np.float32)
        self.embed[0] = 0
        self.kernels = [random.normal(0, (w * dim) ** -0.5, (w, dim, filters)).astype(np.float32) for w in widths]
        self.out = np.full(filters * len(widths), 0.1, np.float32)
        self.bias = np.float32(-1)

    def scores(self, items: np.ndarray, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Logits of texts.  ``codes`` are the rows of ``items`` that the texts consist
        of, with ``gap`` times row 0, an item of nothing, after each text."""
        if len(starts) < 2:
            return np.zeros(0, np.float32)
        vectors = self.embed[items].sum(axis=1)
        codes, best = np.append(codes, np.zeros(self.gap, codes.dtype)), []
        for kernel in self.kernels:
            answers = (vectors @ kernel[0])[codes[:starts[-1]]]
            for j in range(1, len(kernel)):
                answers += (vectors @ kernel[j])[codes[j:starts[-1] + j]]
            best.append(np.maximum.reduceat(answers, starts[:-1], axis=0))
        return np.maximum(np.concatenate(best, axis=1), 0) @ self.out + self.bias

    @property
    def weights(self) -> np.ndarray:
        """Everything the network has learnt, as one vector."""
        return np.concatenate([p.ravel() for p in (self.embed, *self.kernels, self.out, np.atleast_1d(self.bias))])

    def with_weights(self, weights: np.ndarray) -> "ConvNet":
        """A copy of the network that has learnt ``weights`` instead."""
        other, parts = copy.copy(self), [self.embed, *self.kernels, self.out]
        cuts = np.cumsum([p.size for p in parts])
        shaped = [w.reshape(p.shape).astype(np.float32) for w, p in zip(np.split(weights, cuts), parts)]
        other.embed, other.kernels, other.out, other.bias = shaped[0], shaped[1:-1], shaped[-1], np.float32(weights[-1])
        return other

    def score_texts(self, texts: list[np.ndarray]) -> np.ndarray:
        """Logits of texts in the form that ``train`` takes."""
        logits = []
        for at in range(0, len(texts), 64):
            items, starts = join_texts(texts[at:at + 64], self.gap)
            items = np.concatenate([np.zeros((1, items.shape[1]), np.int32), items])
            logits.append(self.scores(items, np.arange(1, len(items)), starts))
        return np.concatenate(logits) if logits else np.zeros(0, np.float32)

    def train(self, texts: list[np.ndarray], labels: np.ndarray, epochs: int = 6, batch: int = 32,
              rate: float = 0.02, seed: int = 7, share: float | None = None) -> "ConvNet":
        """Fit to texts labelled 0 or 1 by AdaGrad on the logistic loss; the rarer
        label counts as much in all as the other.  ``share`` is that of label 1, if not as in ``labels``."""
        random, labels = np.random.default_rng(seed), np.asarray(labels, np.float32)
        if share is None:
            share = labels.mean() if len(labels) else 0.5
        share = min(max(share, 0.02), 0.98)
        weights = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share))
        parts = [self.embed, *self.kernels, self.out]
        seen = [np.full(p.shape, 1e-6, np.float32) for p in parts]
        filters = self.kernels[0].shape[2]
        for _ in range(epochs):
            order = random.permutation(len(texts))
            for at in range(0, len(order), batch):
                some = order[at:at + batch]
                ids, starts = join_texts([texts[i] for i in some], self.gap)
                ids = np.concatenate([ids, np.zeros((self.gap, ids.shape[1]), np.int32)])
                near, best, where = self.embed[ids].sum(axis=1), [], []
                for kernel in self.kernels:
                    answers = sum(near[j:j + starts[-1]] @ kernel[j] for j in range(len(kernel)))
                    top = np.stack([a + answers[a:b].argmax(axis=0) for a, b in zip(starts, starts[1:])])
                    where.append(top)
                    best.append(answers[top, np.arange(filters)])
                hidden = np.concatenate(best, axis=1)
                active = np.maximum(hidden, 0)
                error = (1 / (1 + np.exp(-np.clip(active @ self.out + self.bias, -30, 30))) - labels[some]) \
                    * weights[some] / len(some)
                back = error[:, None] * self.out * (hidden > 0)
                slopes = [np.zeros_like(p) for p in parts[1:]]
                slopes[-1] += error @ active
                touched, moves = [], []
                for k, kernel in enumerate(self.kernels):
                    pull = back[:, k * filters:(k + 1) * filters]
                    for j in range(len(kernel)):
                        slopes[k][j] += np.einsum("bfd,bf->df", near[where[k] + j], pull)
                        touched.append(ids[where[k] + j].ravel())
                        moves.append(np.repeat((pull[:, :, None] * kernel[j].T).reshape(-1, kernel.shape[1]),
                                               ids.shape[1], axis=0))
                symbols, number = np.unique(np.concatenate(touched), return_inverse=True)
                slope = np.zeros((len(symbols), self.embed.shape[1]), np.float32)
                np.add.at(slope, number, np.concatenate(moves))
                slope[symbols == 0] = 0
                seen[0][symbols] += slope ** 2
                self.embed[symbols] -= rate * slope / np.sqrt(seen[0][symbols])
                for part, total, slope in zip(parts[1:], seen[1:], slopes):
                    total += slope ** 2
                    part -= rate * slope / np.sqrt(total)
                self.bias -= np.float32(rate * error.sum())
        return self
