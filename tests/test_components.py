"""Connected components of hard graphs."""

import random

import pytest

from usagelens.operators.components import component_labels


@pytest.mark.parametrize("length", [260, 1000])
def test_path_with_the_least_name_beside_descending_names(spark, length):
    path = [0, *range(length - 1, 0, -1)]
    pairs = spark.createDataFrame(list(zip(path, path[1:])), "a long, b long")
    found = component_labels(pairs).collect()
    assert len(found) == length and {r["component"] for r in found} == {0}


def test_random_graph_equals_union_find(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [(7, 7), (None, 3)]
    parent = list(range(400))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in pairs:
        if a is not None:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    nodes = {i for a, b in pairs if a is not None and a != b for i in (a, b)}
    found = component_labels(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {i: root(i) for i in nodes} and len(found) == len(nodes)
    assert component_labels(spark.createDataFrame([], "a long, b long")).collect() == []
