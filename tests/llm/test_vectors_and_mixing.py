"""Near-duplicate vectors against all pairs; source targets against a plain loop."""

import math
import re

import numpy as np
import pytest

from gaugeworks.llm import embedding_duplicates as vectors
from gaugeworks.llm.components import connected_components
from gaugeworks.llm.mixing import mix_sources, plan_mix


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


@pytest.mark.parametrize("part_rows", [4096, 20])
def test_vector_links_equal_all_pairs(spark, monkeypatch, part_rows):
    monkeypatch.setattr(vectors, "PART_ROWS", part_rows)
    rng = np.random.default_rng(8)
    points = rng.normal(size=(300, 16))
    points[200:260] = points[0] + 0.02 * rng.normal(size=(60, 16))
    points[260:] = 3 * points[np.arange(40)]
    rows = [(k, p.tolist()) for k, p in enumerate(points)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [math.nan] * 16, [math.inf] * 16, [1.0, 2.0, 3.0], [1.0, 2.0, 3.0]]
    rows += [(1000 + k, v) for k, v in enumerate(odd)]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.embedding_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    root = np.arange(300)
    for _ in range(20):
        root = np.where(near, root[None, :], 999).min(axis=1)
    expected = {k: (int(near[k].sum()) - 1, int(root[k]), bool(root[k] == k)) for k in range(300)}
    expected |= {1000 + k: (0, 1000 + k, True) for k in range(6)} | {1006: (1, 1006, True), 1007: (1, 1006, False)}
    assert found == expected


def test_mix_keeps_columns_of_any_name(spark):
    names = ["words", "place", "tilt", "cut", "rate", "document", "has_source", "source_name"]
    rows = [(k, "one two", "ab"[k % 2], *(f"{n}{k}" for n in names)) for k in range(6)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    found = mix_sources(docs, plan_mix(docs))
    assert found.columns == [*docs.columns, "size", "source_size", "target", "copies"]
    assert sorted(tuple(r)[: len(docs.columns)] for r in found.collect()) == rows


def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(9)
    sizes = {"a": 400, "b": 300, "c": 20, None: 100}
    rows = [(f"w{k} " * int(rng.integers(1, 60)), s) for s, n in sizes.items() for k in range(n)] + [(None, "a"), ("", "empty")]
    rows = [(k, t, s, "x") for k, (t, s) in enumerate(rows)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, words string")
    found = mix_sources(docs, plan_mix(docs)).collect()
    assert len(found) == len(rows)
    total = {}
    for _, text, source, _ in rows:
        total[source] = total.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    names = sorted(total, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    left, open_names, target = 1.5 * sum(total.values()), set(names), {}
    while over := [s for s in open_names if left * weight[s] / sum(weight[x] for x in open_names) > 2 * total[s]]:
        for s in over:
            target[s] = 2 * total[s]
        left, open_names = left - sum(target[s] for s in over), open_names.difference(over)
    level = left / max(1, sum(weight[x] for x in open_names))
    target |= {s: level * weight[s] for s in open_names}
    for s in names:
        own = [r for r in found if r.source == s]
        assert all(r.source_size == total[s] and r.target == pytest.approx(target[s]) and r.copies <= 2 for r in own)
        assert sum(r["size"] * r.copies for r in own) == pytest.approx(target[s], rel=0.02, abs=30)
    again = mix_sources(docs, plan_mix(docs)).collect()
    assert sorted((r.doc_id, r.copies) for r in again) == sorted((r.doc_id, r.copies) for r in found)
    assert mix_sources(docs.limit(0), plan_mix(docs.limit(0))).count() == 0
