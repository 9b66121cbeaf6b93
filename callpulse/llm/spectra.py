"""Eigendecompositions of scatter matrices, kept up to date by rank-one updates.

A spectrum holds how many vectors it has seen, their mean, and the eigenvalues and eigenvectors of
the sum of their centred outer products. Adding ``u u'`` to it needs no new decomposition: the new
eigenvalues are the roots of a secular equation between the old ones. Directions that the update
leaves as they are drop out first (deflation).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

EPS = np.finfo(float).eps


class Spectrum(NamedTuple):
    """``values`` in rising order, with their eigenvectors in the columns of ``vectors``."""
    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray


def empty(dimensions: int) -> Spectrum:
    return Spectrum(0, np.zeros(dimensions), np.zeros(dimensions), np.eye(dimensions))


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(weights / (poles - x)) = 0`` for rising, distinct poles and weights above 0.

    Returns the roots and the matrix of every pole less every root (a row for each root). Each root
    is sought as a distance from its nearer pole, so that small differences stay exact. Newton's
    method goes by the function times that distance, which has no pole there; where a step leaves
    the bounds known so far, the middle between them is tried instead.
    """
    n = len(poles)
    gap = np.append(poles[1:], poles[-1] + weights.sum()) - poles
    apart = poles[None, :] - poles[:, None]
    lower_half = (1 + (1 / (apart - gap[:, None] / 2)) @ weights > 0) | (np.arange(n) == n - 1)
    origin = np.where(lower_half, np.arange(n), np.minimum(np.arange(n) + 1, n - 1))
    away = poles[None, :] - poles[origin][:, None]
    low, high = np.where(lower_half, 0, -gap / 2), np.where(lower_half, gap / 2, 0)
    high[-1] = gap[-1]
    at, turn = (low + high) / 2, 0
    while True:
        inverse = 1 / (away - at[:, None])
        value, slope = 1 + inverse @ weights, inverse ** 2 @ weights
        low, high = np.where(value > 0, low, at), np.where(value > 0, at, high)
        middle, turn = (low + high) / 2, turn + 1
        step = at - at * value / (value + at * slope)
        new = np.where((step > low) & (step < high) & (turn % 8 > 0), step, middle)
        exact = np.abs(value) <= 8 * EPS * (1 + np.abs(inverse) @ weights)
        if np.all(exact | (np.abs(new - at) <= 4 * EPS * np.abs(at)) | (middle <= low) | (middle >= high)):
            return poles[origin] + at, away - at[:, None]
        at = np.where(exact, at, new)


def rank_one_update(values: np.ndarray, vectors: np.ndarray, update: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors after adding the outer product of ``update`` with itself."""
    part = update @ vectors
    size = part @ part
    if not size:
        return values, vectors
    tolerance = 8 * EPS * max(values[-1], size)
    vectors, last = vectors.copy(), None
    for k in np.flatnonzero(np.abs(part) * np.sqrt(size) > tolerance):
        if last is not None and values[k] - values[last] <= tolerance:
            # Equal eigenvalues: turn their plane so that the update touches one of the two alone.
            length = np.hypot(part[last], part[k])
            turn = np.array([[part[k], part[last]], [-part[last], part[k]]]) / length
            vectors[:, [last, k]] = vectors[:, [last, k]] @ turn
            part[last], part[k] = 0, length
        last = k
    live = np.flatnonzero(np.abs(part) * np.sqrt(size) > tolerance)
    if len(live):
        poles = values[live]
        roots, less = secular_roots(poles, part[live] ** 2)
        # The update that has exactly these roots; it keeps the new eigenvectors orthogonal.
        apart = poles[None, :] - poles[:, None] + np.eye(len(live))
        exact = np.sqrt(np.abs(np.prod(-less / np.where(np.eye(len(live), dtype=bool), 1, -apart), 0)))
        turned = np.copysign(exact, part[live])[None, :] / less
        turned /= np.linalg.norm(turned, axis=1)[:, None]
        vectors[:, live] = vectors[:, live] @ turned.T
        values = values.copy()
        values[live] = roots
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def condensed(rows: np.ndarray) -> np.ndarray:
    """No more rows than columns with the same sum of outer products, by an orthogonal transformation."""
    return np.linalg.qr(rows, mode="r") if len(rows) > rows.shape[1] else rows


def _updated(spectrum: Spectrum, count: int, mean: np.ndarray, updates: np.ndarray) -> Spectrum:
    """Add vectors given by their number, mean and rows whose outer products add up to their scatter."""
    total = spectrum.count + count
    shift = mean - spectrum.mean
    values, vectors = spectrum.values, spectrum.vectors
    for update in (*condensed(updates), shift * np.sqrt(spectrum.count * count / total)):
        values, vectors = rank_one_update(values, vectors, update)
    return Spectrum(total, spectrum.mean + shift * (count / total), values, vectors)


def add_vectors(spectrum: Spectrum, rows: np.ndarray) -> Spectrum:
    """Add the rows of a matrix."""
    return _updated(spectrum, len(rows), rows.mean(0), rows - rows.mean(0)) if len(rows) else spectrum


def combine(spectrum: Spectrum, others: list[Spectrum]) -> Spectrum:
    """Add all vectors of other spectra: their eigenvectors and the distances of their means are updates."""
    count = sum(other.count for other in others)
    if not count:
        return spectrum
    mean = sum(other.mean * (other.count / count) for other in others)
    updates = [np.vstack([(other.vectors * np.sqrt(np.maximum(other.values, 0))).T,
                          (other.mean - mean) * np.sqrt(other.count)]) for other in others]
    return _updated(spectrum, count, mean, np.concatenate(updates))
