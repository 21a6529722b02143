"""Vector links against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from adspark.llm import embedding_dedup as dedup


def _plain(rows: list[tuple], cosine: float = 0.9) -> dict[int, tuple[int, int]]:
    ids = np.array([i for i, _ in rows])
    unit = np.array([v for _, v in rows], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= cosine
    group = ids.copy()
    for _ in rows:
        group = np.array([group[n].min() for n in near])
    return {i: (int(n.sum()) - 1, int(g)) for i, n, g in zip(ids.tolist(), near, group)}


def test_groups_and_copies_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((30, 24))
    rows = [(i, (centres[i % 30] + rng.standard_normal(24) * 0.12).astype(np.float32).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[3][1]) for i in range(40)] + [(2000 + i, rng.standard_normal(24).tolist()) for i in range(60)]
    want = _plain(rows)
    odd = [(5000, None), (5001, []), (5002, [0.0] * 24), (5003, [float("nan")] * 24), (5004, [None, *[1.0] * 23]),
           (5005, [float("inf")] + [1.0] * 23), (5006, [1.0, 2.0]), (None, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    got = {r.vec_id: r for r in dedup.near_vectors(table).collect()}
    assert len(got) == len(rows) + len(odd)
    for i, _ in odd:
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, i is not None)
    links = sum(n for n, _ in want.values())
    assert all(got[i].n_links <= n for i, (n, _) in want.items())
    assert sum(got[i].n_links for i in want) >= 0.97 * links
    assert np.mean([got[i].component_id == g for i, (_, g) in want.items()]) > 0.98


def test_large_groups_are_compared_in_blocks(spark):
    rng = np.random.default_rng(5)
    centre = rng.standard_normal(16)
    rows = [(i, (centre + rng.standard_normal(16) * 0.02).tolist()) for i in range(dedup.BLOCK + 700)]
    got = dedup.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(len(rows) - 1, 0)}


def test_table_plan_meets_the_recall():
    for vectors in (10, 10_000, 10_000_000):
        directions, tables = dedup.table_plan(vectors, 0.9, 0.95)
        assert 1 - (1 - dedup.agreement(np.sqrt(0.2)) ** directions) ** tables >= 0.95
    assert dedup.agreement(0.1) == pytest.approx(1 - 0.1 * 2 / np.sqrt(2 * np.pi) / dedup.STEP, abs=1e-6)


def test_empty_table(spark):
    assert dedup.near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0
