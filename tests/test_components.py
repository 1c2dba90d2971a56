"""Connected components against known ones."""

from __future__ import annotations

from rcmspark.operators import components


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (7, 7), (None, 3)], "u long, v long")
    got = {r.id: r.component for r in components.components(edges).collect()}
    assert got == {**{k: 0 for k in range(1, 61)}, 101: 100}
