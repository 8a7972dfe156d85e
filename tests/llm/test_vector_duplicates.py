"""Near-duplicate vectors against all pairs. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from railpulse.llm import vector_duplicates
from railpulse.llm.vector_duplicates import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<double>, node long, key string"


def near(rng: np.random.Generator, vector: np.ndarray, cosine: float) -> np.ndarray:
    """A vector at that cosine from a unit vector."""
    aside = rng.standard_normal(len(vector))
    aside -= (aside @ vector) * vector
    return cosine * vector + np.sqrt(1 - cosine**2) * aside / np.linalg.norm(aside)


def links_of(rows: dict[int, np.ndarray]) -> np.ndarray:
    unit = np.array([v / np.linalg.norm(v) for v in rows.values()])
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    return linked


@pytest.mark.parametrize("block", [2048, 40])
def test_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_duplicates, "BLOCK", block)
    rng = np.random.default_rng(1)
    unit = lambda: (lambda v: v / np.linalg.norm(v))(rng.standard_normal(32))
    rows = {i: unit() * rng.uniform(0.1, 100) for i in range(300)}
    centre = unit()
    rows |= {i: near(rng, centre, 0.98) for i in range(300, 450)}  # one crowded group
    rows |= {i: rows[i - 450] for i in range(450, 480)} | {i: rows[300] for i in range(480, 500)}  # equal vectors
    linked = links_of(rows)
    ids, component = np.array(list(rows)), np.array(list(rows))
    for _ in range(20):
        component = np.minimum(component, np.where(linked, component[None, :], 10**9).min(axis=1))
    expected = {i: (n, c, i == c) for i, n, c in zip(ids.tolist(), linked.sum(axis=1).tolist(), component.tolist(), strict=True)}

    odd = {-1: None, -2: [], -3: [0.0] * 32, -4: [float("nan")] + [1.0] * 31, -5: [None] + [1.0] * 31, -6: [1.0, 2.0], -7: [float("inf")] * 32}
    expected |= {i: (0, i, True) for i in odd}
    table = [(i, v.tolist(), 1, "k") for i, v in rows.items()] + [(i, v, 1, "k") for i, v in odd.items()]
    found = near_duplicate_vectors(spark.createDataFrame(table, SCHEMA).repartition(3))
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()} == expected


def test_pairs_near_the_threshold_are_found(spark):
    rng = np.random.default_rng(2)
    rows = {}
    for i in range(0, 4000, 2):
        first = rng.standard_normal(64)
        rows[i] = first / np.linalg.norm(first)
        rows[i + 1] = near(rng, rows[i], 0.9 + 0.02 * rng.random() + 1e-9)
    table = spark.createDataFrame([(i, v.tolist(), 1, "k") for i, v in rows.items()], SCHEMA)
    found = near_duplicate_vectors(table).agg({"n_links": "sum"}).first()[0]
    assert 0.95 * links_of(rows).sum() <= found <= links_of(rows).sum()


def test_null_and_repeated_ids_and_no_rows(spark):
    one, two = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0]
    table = spark.createDataFrame([(None, one, 1, "k"), (7, one, 1, "k"), (7, two, 1, "k"), (7, two, 1, "k"), (None, None, 1, "k")], SCHEMA)
    found = sorted((tuple(r) for r in near_duplicate_vectors(table).collect()), key=str)
    assert found == sorted([(None, 1, 7, False), (7, 1, 7, True), (7, 1, 7, True), (7, 1, 7, True), (None, 0, None, True)], key=str)
    assert near_duplicate_vectors(table.limit(0)).count() == 0
    assert near_duplicate_vectors(table.where("embedding is null")).count() == 1
