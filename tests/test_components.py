import random

from facturo.operators.components import connected_components


def smallest_reachable(links):
    near = {}
    for a, b in links:
        near.setdefault(a, {a}).add(b)
        near.setdefault(b, {b}).add(a)
    found = {}
    for start in sorted(near):
        if start in found:
            continue
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return found


def test_chain_star_and_random_graph(spark):
    rng = random.Random(3)
    chain = list(range(1000, 1060))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:]))
    links += [(5000, 4000 + i) for i in range(50)]
    links += [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == smallest_reachable(links)


def test_nulls_and_no_links(spark):
    none = spark.createDataFrame([(None, "x"), ("y", None)], "a string, b string")
    assert connected_components(none).collect() == []
