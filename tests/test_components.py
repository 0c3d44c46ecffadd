"""Connected components on long chains, stars and odd link tables."""

from __future__ import annotations

from eventlake.operators.components import component_labels, connected_components


def test_long_chain_is_one_component(spark):
    links = spark.range(300).selectExpr("id * 7 % 301 AS a", "(id + 1) * 7 % 301 AS b")
    assert {r.component for r in connected_components(links).collect()} == {0}


def test_separate_groups_loops_and_repeats(spark):
    links = spark.createDataFrame([(5, 4), (4, 5), (5, 9), (2, 2), (8, 7), (8, 7)], "a long, b long")
    got = {r.id: r.component for r in connected_components(links).collect()}
    assert got == {4: 4, 5: 4, 9: 4, 2: 2, 7: 7, 8: 7}


def test_no_links_gives_no_rows(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_items_sharing_keys_are_grouped(spark):
    edges = spark.createDataFrame([(1, "x"), (2, "x"), (2, "y"), (3, "y"), (9, "z")], "item long, key string")
    assert {r["item"]: r.label for r in component_labels(edges).collect()} == {1: 1, 2: 1, 3: 1, 9: 9}
