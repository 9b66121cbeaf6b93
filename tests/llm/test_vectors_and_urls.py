"""Embedding and URL operators against plain Python over small rows with nulls, ties and repeats."""

import hashlib
import math

import numpy as np
import pytest

from callpulse.llm import centroids, spectra, url_filter, whitening

RNG = np.random.default_rng(3)
VECTORS = (RNG.normal(size=(60, 6)) * [3, 2, 1, 1, 0.5, 0]).astype(np.float32).tolist()
ODD = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] + [0.0] * 5, [1.0, 2.0]]


@pytest.fixture(scope="module")
def table(spark):
    rows = list(enumerate([*VECTORS, *VECTORS[:5], *ODD])) + [(0, VECTORS[0])]
    schema = "vec_id long, embedding array<float>"
    return spark.createDataFrame(rows, schema).selectExpr("*", "0 AS n", "'x' AS cluster", "1 AS component").repartition(4)


def kept_vectors():
    return [(k, v) for k, v in enumerate([*VECTORS, *VECTORS[:5]])] + [(0, VECTORS[0])]


@pytest.mark.parametrize("rows", [
    RNG.normal(size=(400, 12)), np.repeat(RNG.integers(0, 3, (4, 12)).astype(float), 50, 0), np.zeros((9, 12)),
    np.ones((1, 12)), RNG.normal(size=(200, 12)) * np.logspace(-6, 6, 12) + 1e5])
def test_spectra_equal_a_whole_decomposition(rows):
    scatter = (rows - rows.mean(0)).T @ (rows - rows.mean(0))
    some, rest = spectra.empty(12), spectra.empty(12)
    for part in np.array_split(rows[:len(rows) // 3], 5):
        some = spectra.add_vectors(some, part)
    spectrum = spectra.combine(some, [rest, spectra.add_vectors(rest, rows[len(rows) // 3:])])
    size = max(np.linalg.eigvalsh(scatter)[-1], 1)
    assert spectrum.count == len(rows) and np.allclose(spectrum.mean, rows.mean(0))
    assert np.abs(spectrum.vectors.T @ spectrum.vectors - np.eye(12)).max() < 1e-12
    assert np.abs((spectrum.vectors * spectrum.values) @ spectrum.vectors.T - scatter).max() < 1e-11 * size


def test_whitened_embeddings(table):
    kept = kept_vectors()
    x = np.floor(1024 * np.array([v for _, v in kept], float)).astype(np.int64) + 100_000
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(0)) @ vectors[:, ::-1] / np.sqrt(np.maximum(values[::-1], 1e-9))
    found = whitening.whiten_embeddings(table).collect()
    assert sorted((r["vec_id"], r["component"]) for r in found) == sorted((k, c) for k, _ in kept for c in range(1, 7))
    place = {k: at for at, (k, _) in enumerate(kept)}
    for row in found:
        at, c = place[row["vec_id"]], row["component"] - 1
        assert row["n"] == len(x) and row["deviation"] == ((len(x) * x[at] - x.sum(0)) ** 2).sum()
        assert abs(row["whitened"]) == pytest.approx(abs(expected[at, c]) if c < 5 else 0, abs=1e-9)
        assert row["explained"] == pytest.approx(max(values[5 - c], 0) / values.sum(), abs=1e-12)
        assert row["identity_error"] < 1e-9


def test_clusters(table):
    kept = kept_vectors()
    rows = np.floor(64 * np.array([v for _, v in kept], float)).astype(int)
    order = sorted(range(len(kept)), key=lambda at: (hashlib.sha256(f"1:{kept[at][0]}".encode()).hexdigest(), kept[at][1]))
    centre = rows[order[:4]]
    for _ in range(3):
        nearest = ((rows[:, None] - centre) ** 2).sum(2).argmin(1)
        centre = np.array([rows[nearest == k].sum(0) // (nearest == k).sum() if (nearest == k).any() else centre[k] for k in range(4)])
    away = ((rows[:, None] - centre) ** 2).sum(2)
    nearest, away = away.argmin(1), away.min(1)
    expected = sorted((k, nearest[at], away[at], away[nearest == nearest[at]].sum(), away.sum(),
                       hashlib.sha256(",".join(map(str, centre[nearest[at]])).encode()).hexdigest()) for at, (k, _) in enumerate(kept))
    for block in (1, 4):
        assert sorted(map(tuple, centroids.cluster_embeddings(table, 4, 3, 6, block).collect())) == expected


def test_few_or_no_vectors(spark, table):
    none = table.limit(0)
    assert whitening.whiten_embeddings(none).count() == centroids.cluster_embeddings(none).count() == 0
    one = spark.createDataFrame([(1, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert [(r["whitened"], r["explained"], r["deviation"]) for r in whitening.whiten_embeddings(one).collect()] == [(0, 0, 0)] * 2
    assert [r["distance"] for r in centroids.cluster_embeddings(one, dimensions=2).collect()] == [0]


# Invented URLs.
URLS = ["http://Example.com/de/a", "https://m.example.com/de", "http://notexample.com/de/", "ftp://a.b/x?b=2&a=1#top", "http://a.b:80/x?a=1&utm_source=z&b=2",
        "a.b/x", None, "", "http://", "http://c.d", "https://C.D/#part", "http://c.d/other", "see http://x/?u=http://example.com/de/", "http://a.b/x?a=1"]


def test_url_filter(spark):
    rules = [url_filter.Rule("block", "com"), url_filter.Rule("allow", "example.com", "/de/")]
    pages = spark.createDataFrame([*enumerate(URLS), (3, URLS[3])], "page_id long, url string").selectExpr("*", "'x' AS host", "1 AS key", "2 AS block")
    listed = spark.createDataFrame([("http://a.b/x?a=1&b=2",), ("http://c.d/",), ("http://example.com/de/a",), (None,), ("none",)], "url string")
    expected = {0: ("example.com", "/de/a", "example.com/de/", "allow"), 1: ("m.example.com", "/de", "com/", "block"),
                2: ("notexample.com", "/de/", "com/", "block"), 3: ("a.b", "/x", None, "block"), 4: ("a.b:80", "/x", None, "block"),
                5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"),
                9: ("c.d", "", None, "block"), 10: ("c.d", "/", None, "block"), 11: ("c.d", "/other", None, "allow"),
                12: ("x", "/", None, "allow"), 13: ("a.b", "/x", None, "allow")}
    found = url_filter.filter_urls(pages, listed, rules).collect()
    assert len(found) == len(URLS) + 1 and {r[0]: tuple(r[1:]) for r in found} == expected
    assert {r["verdict"] for r in url_filter.filter_urls(pages, listed.limit(0)).collect()} == {"allow"}


def test_full_bloom_filter_changes_no_verdict(spark):
    # Invented URLs: far more listed ones than the single block of the filter tells apart.
    pages = spark.range(3000).selectExpr("id AS page_id", "concat('http://h/', id) AS url")
    found = url_filter.filter_urls(pages, pages.filter("page_id % 3 = 0"), most_blocks=1)
    assert {(r["page_id"] % 3 == 0, r["verdict"]) for r in found.collect()} == {(True, "block"), (False, "allow")}
    bits = url_filter.bloom_filter(pages.filter("page_id % 3 = 0").selectExpr("url AS listed_url"))
    let_pass = url_filter.possible_hits(pages.filter("page_id % 3 > 0").withColumnRenamed("url", "key"), bits)
    assert let_pass.filter("key IS NOT NULL").count() < 60
