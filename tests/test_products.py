"""Product matching by names looked up inside the row and by a join of phrases."""

import re

import pytest

from callpulse.operators.products import attach_product

CATALOG = [(1, "Tea Pot", "kitchen"), (2, "tea-pot, XL", "kitchen"), (3, "TEA POT", "copy"), (4, "Lamp", "home"), (5, "...", "none"), (6, "Pot XL 2", "x")]
TEXTS = ["A tea pot xl please, or a lamp", "the tea  POT broke", "teapot", None, "", "lamp! tea pot", "xl 2", "my pot xl 2", "tea", "ends in tea pot", "the tea  POT broke"]


def best(text):
    words = lambda s: re.findall(r"[\w']+", s.lower())
    said, found = words(text or ""), []
    for number, name, _ in CATALOG:
        for at in range(len(said)):
            if words(name) and said[at:at + len(words(name))] == words(name):
                found.append((at, -len(words(name)), number))
    return min(found)[2] if found else None


@pytest.mark.parametrize("names_in_plan", [100, 2])
def test_earliest_longest_name_wins(spark, names_in_plan):
    calls = spark.createDataFrame(list(enumerate(TEXTS)), "id long, transcript string")
    catalog = spark.createDataFrame(CATALOG, "product_id long, product_name string, product_category string")
    found = attach_product(calls, catalog, names_in_plan=names_in_plan).collect()
    assert {r["id"]: r["product_id"] for r in found} == {k: best(text) for k, text in enumerate(TEXTS)} and len(found) == len(TEXTS)
    assert {r["product_id"] for r in attach_product(calls, catalog.limit(0), names_in_plan=names_in_plan).collect()} == {None}
