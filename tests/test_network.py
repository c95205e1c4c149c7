"""Graph results against brute force on the collected (small) graphs."""

from __future__ import annotations

import numpy as np
import pytest

from carestar.plans import network
from carestar.plans.star import load_star


@pytest.fixture(scope="module")
def visits(spark, sf001):
    star = load_star(spark, sf001)
    return star, network.provider_visits(star).toPandas()


def test_pagerank_matches_power_iteration(visits):
    star, v = visits
    v = v.sort_values(["patient_id", "admit_date", "claim_id"])
    nodes = sorted(v.provider_id.unique())
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for _, g in v.groupby("patient_id"):
        prov = list(g.provider_id)
        for a, b in zip(prov, prov[1:]):
            if a != b:
                w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(10000):
        dm = r[out == 0].sum()
        contrib = (r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        nr = 0.15 / n + 0.85 * (contrib + dm / n)
        if np.abs(nr - r).sum() < 1e-13:
            r = nr
            break
        r = nr
    got = {row.provider_id: row.rank for row in network.hospital_transfer_pagerank(star).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for p in nodes:
        assert abs(got[p] - r[idx[p]]) < 1e-8


def test_components_match_union_find(visits):
    star, v = visits
    parent = {p: p for p in v.provider_id.unique()}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, g in v.groupby("patient_id"):
        prov = list(g.provider_id.unique())
        for other in prov[1:]:
            a, b = find(prov[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    want = {p: min(q for q in parent if find(q) == find(p)) for p in parent}
    got = {r.provider_id: r.component_id for r in network.hospital_shared_patient_components(star).collect()}
    assert got == want


def test_components_on_a_made_up_graph(spark):
    from carestar.operators.graph import min_label_components
    edges = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "b"), (4, "c"), (5, "c"), (9, "z")],
                                  "provider_id long, patient_id string")
    got = {r.provider_id: r.label for r in min_label_components(edges, "provider_id", "patient_id").collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 3, 5: 3, 9: 9}


def test_components_of_a_long_chain(spark):
    from carestar.operators.graph import connected_components
    links = spark.createDataFrame([(k, k + 1) for k in range(3000)] + [(9000, 9000), (None, 5)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert got == {**dict.fromkeys(range(3001), 0), 9000: 9000}


def test_pagerank_leaves_nothing_cached(spark):
    from carestar.operators.graph import weighted_pagerank
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    edges = spark.createDataFrame([(0, 1, 1.0), (1, 2, 1.0), (2, 0, 2.0), (2, 3, 1.0)], "src long, dst long, weight double")
    assert abs(sum(r["rank"] for r in weighted_pagerank(spark.range(4), edges).collect()) - 1) < 1e-9
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before
