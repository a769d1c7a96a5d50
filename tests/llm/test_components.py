"""Connected components against a plain search over small graphs."""

import random

import pytest

from barsmith.llm.components import connected_components

RANDOM = random.Random(5)
GRAPHS = {
    "none": [],
    "chain in mixed order": [(a, a + 1) if a % 3 else (a + 1, a) for a in range(40)],
    "hub that is not the least": [(50, a) for a in range(49)] + [(50, 50), (50, 3)],
    "stars joined by their leaves": [(a, 0) for a in range(1, 9)] + [(a, 10) for a in range(11, 19)] + [(8, 18)],
    "random": [(RANDOM.randrange(-60, 60), RANDOM.randrange(-60, 60)) for _ in range(70)],
}


def search(links):
    """The least node that each linked node reaches, for all nodes that reach a smaller one."""
    around = {}
    for a, b in links:
        around.setdefault(a, set()).add(b)
        around.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(around):
        waiting = [start] if start not in found else []
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = start
                waiting += around[node]
    return {node: least for node, least in found.items() if node != least}


@pytest.mark.parametrize("name", GRAPHS)
def test_components_equal_a_plain_search(spark, name):
    rows = connected_components(spark.createDataFrame(GRAPHS[name], "node bigint, target bigint")).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == search(GRAPHS[name])
