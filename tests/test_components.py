"""Connected components of long chains and self-links."""

from eventlake.operators.components import connected_components


def test_long_chains_form_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)], "left long, right long")
    roots = {r.node: r.root for r in connected_components(edges).collect()}
    assert roots == {**{i: 0 for i in range(1, 201)}, 501: 500}
