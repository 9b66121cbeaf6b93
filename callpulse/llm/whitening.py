"""Whitening of embeddings by an incremental eigendecomposition.

Every task keeps a spectrum of the vectors it reads, brought up to date by rank-one updates. Spectra
are then combined, some at a time, until a single one is left. Its eigenvectors are close to those of
the covariance of all vectors; a Rayleigh-Ritz step over the whole table, which measures that
covariance between them, makes them exact to double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callpulse.llm.spectra import Spectrum, add_vectors, combine, empty
from callpulse.llm.stored import stored
from callpulse.llm.vectors import scaled, usable, whole_vectors
from callpulse.sources.tables import load_table

SCALE, SHIFT = 1024, 100_000
COMPONENTS = 8
#: Spectra that one task combines.
COMBINED = 32
SPECTRUM = "count long, total array<long>, mean array<double>, values array<double>, vectors array<double>"
#: A direction counts as having no variance below this part of the largest eigenvalue.
FLAT = 1e-12


class Whitening(NamedTuple):
    """What whitens a vector: ``total`` is the exact sum of the ``count`` fitted vectors, ``axes`` has
    a unit eigenvector in each column, by falling eigenvalue."""
    count: int
    total: np.ndarray
    values: np.ndarray
    axes: np.ndarray

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Rows less the mean, taken from small differences so that no digits are lost."""
        whole = self.total // self.count
        return (rows - whole) - (self.total - whole * self.count) / self.count

    def scales(self, components: int) -> np.ndarray:
        """One over the standard deviation along each of the first axes; 0 where there is none."""
        values = self.values[:components]
        there = values > FLAT * max(self.values[0], 1e-300)
        return np.where(there, 1 / np.sqrt(np.where(there, values, 1)), 0)


def _row(spectrum: Spectrum, total: np.ndarray) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.list_(pa.int64()), *[pa.list_(pa.float64())] * 3]
    cells = [spectrum.count, total, spectrum.mean, spectrum.values, spectrum.vectors.reshape(-1)]
    return pa.RecordBatch.from_arrays([pa.array([cell], kind) for cell, kind in zip(cells, kinds)],
                                      ["count", "total", "mean", "values", "vectors"])


def _spectrum(row: dict, dimensions: int) -> tuple[Spectrum, np.ndarray]:
    return Spectrum(row["count"], np.array(row["mean"]), np.array(row["values"]),
                    np.array(row["vectors"]).reshape(dimensions, dimensions)), np.array(row["total"], np.int64)


def task_spectra(vectors: DataFrame, dimensions: int) -> DataFrame:
    """A spectrum for each task that reads some of ``vectors``, and the exact sum of what it read."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum, total = empty(dimensions), np.zeros(dimensions, np.int64)
        for batch in batches:
            rows = scaled(batch, dimensions, SCALE, SHIFT)
            spectrum, total = add_vectors(spectrum, rows.astype(float)), total + rows.sum(0)
        if spectrum.count:
            yield _row(spectrum, total)
    return stored(vectors.mapInArrow(run, SPECTRUM), "spectra")


def combine_spectra(spectra: DataFrame, dimensions: int) -> tuple[Spectrum, np.ndarray] | None:
    """One spectrum out of many, combined in rounds of tasks; none if there is none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_of, total = empty(dimensions), np.zeros(dimensions, np.int64)
        for batch in batches:
            some = [_spectrum(row, dimensions) for row in batch.to_pylist()]
            all_of = combine(all_of, [spectrum for spectrum, _ in some])
            total = sum((part for _, part in some), total)
        if all_of.count:
            yield _row(all_of, total)
    number = spectra.count()
    while number > 1:
        parts = -(-number // COMBINED)
        spectra = stored(spectra.repartition(parts).mapInArrow(run, SPECTRUM), "spectra")
        number = spectra.count()
    return _spectrum(spectra.first().asDict(), dimensions) if number else None


def covariance_along(vectors: DataFrame, fit: Whitening, axes: np.ndarray) -> np.ndarray:
    """The covariance of all vectors between the columns of ``axes``, centred before multiplying."""
    size = axes.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            along = fit.centred(scaled(batch, len(axes), SCALE, SHIFT)) @ axes
            products += along.T @ along
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(products.reshape(-1))], ["cell", "product"])
    sums = vectors.mapInArrow(run, "cell long, product double").groupBy("cell").agg(F.sum("product").alias("product"))
    result = np.zeros(size * size)
    for row in sums.collect():
        result[row["cell"]] = row["product"]
    return result.reshape(size, size) / fit.count


def fit_whitening(vectors: DataFrame, dimensions: int) -> Whitening | None:
    """Learn how to whiten ``vectors``; none if there are none."""
    found = combine_spectra(task_spectra(vectors, dimensions), dimensions)
    if found is None:
        return None
    spectrum, total = found
    rough = Whitening(spectrum.count, total, spectrum.values, spectrum.vectors)
    values, turn = np.linalg.eigh(covariance_along(vectors, rough, spectrum.vectors))
    axes = np.linalg.qr(spectrum.vectors @ turn[:, ::-1])[0]
    return Whitening(spectrum.count, total, np.maximum(values[::-1], 0), axes)


def whiten(vectors: DataFrame, fit: Whitening, components: int = COMPONENTS) -> DataFrame:
    """A row for each vector and component: ``vec_id``, ``component`` from 1, ``deviation`` and ``whitened``.

    ``deviation`` is the squared distance of the vector from the mean times the square of the number
    of fitted vectors, an exact integer; it is null where 64 bits do not hold it.
    """
    scales = fit.scales(components)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = scaled(batch, len(fit.total), SCALE, SHIFT)
            away, near = rows * fit.count - fit.total, fit.centred(rows)
            far = ((near * fit.count) ** 2).sum(1) >= 2.0 ** 63
            white = near @ fit.axes[:, :len(scales)] * scales
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(rows)), len(scales)))),
                 pa.array(np.tile(np.arange(1, len(scales) + 1, dtype=np.int32), len(rows))),
                 pa.array(np.repeat((away ** 2).sum(1), len(scales)), mask=np.repeat(far, len(scales))),
                 pa.array(white.reshape(-1))], ["vec_id", "component", "deviation", "whitened"])
    return vectors.mapInArrow(run, "vec_id long, component int, deviation long, whitened double")


def whiten_embeddings(table: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whiten the column ``embedding`` of a table that also has ``vec_id``.

    Vectors that are null or empty, or have a null, NaN or infinite component, are left out; so are
    those of another length than most have. Components become integers first. Returns a row for each
    vector and component: ``vec_id``, ``component``, the number ``n`` of vectors, ``deviation``,
    ``whitened``, ``explained`` (the component's share of the variance) and ``identity_error``, how
    far the covariance of ``whitened`` is from the identity. Repeated rows count as often as they
    occur. Components without variance are whitened to 0 and left out of the error.
    """
    lengths = table.filter(usable()).groupBy(F.size("embedding").alias("length")).count()
    most = lengths.orderBy(F.desc("count"), "length").first()
    vectors = whole_vectors(table, most["length"] if most else 0)
    fit = fit_whitening(vectors, most["length"]) if most else None
    if fit is None:
        nothing = ("component int", "n long", "deviation long", "whitened double", "explained double", "identity_error double")
        return vectors.select("vec_id", *[F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in nothing])
    scales = fit.scales(components)
    white = covariance_along(vectors, fit, fit.axes[:, :len(scales)] * scales)
    error = float(np.abs(white - np.diag((scales > 0).astype(float))).max())
    explained = fit.values[:components] / max(fit.values.sum(), 1e-300)
    return (whiten(vectors, fit, components)
            .select("vec_id", "component", F.lit(fit.count).cast("long").alias("n"), "deviation", "whitened",
                    F.element_at(F.array(*map(F.lit, explained.tolist())), F.col("component")).alias("explained"),
                    F.lit(error).alias("identity_error")))


def whiten_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``embeddings`` table, whitened along its eight main components."""
    return whiten_embeddings(load_table(spark, data_dir, "embeddings"))
