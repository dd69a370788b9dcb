"""Connected components against a plain search."""

import random

import pytest

from paysift.functions.components import connected_components


def expected(links):
    near = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        waiting = [start]
        while waiting:
            if (node := waiting.pop()) not in found:
                found[node] = start
                waiting += near[node]
    return found


def chain(ids):
    return list(zip(ids, ids[1:]))


ENDS_SMALL = [0, *range(400, 598), 1]
SHUFFLED = random.Random(4).sample(range(300), 300)


@pytest.mark.parametrize(
    "links",
    [
        [],
        [(3, 3)],
        chain(range(200)),
        chain(ENDS_SMALL),
        chain(SHUFFLED),
        [(9, 1), (9, 2), (9, 3), (2, 9), (7, 8)],
        [(random.Random(k).randrange(500), random.Random(-k).randrange(500)) for k in range(1, 300)],
    ],
)
def test_components(spark, links):
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({row["id"] for row in found})
    assert {row["id"]: row["component"] for row in found} == expected(links)
