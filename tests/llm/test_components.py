"""Connected components against following the links one by one."""

import random

import pytest

from equiscan.llm.components import connected_components, joined_components


@pytest.mark.parametrize("method", [connected_components, joined_components])
def test_components_match_following_the_links(spark, method):
    rnd = random.Random(12)
    names = rnd.sample(range(10**12), 700)
    # A long chain, a node with many links, and scattered ones; some links repeat, one leads back to its node.
    links = [*zip(names[:60], names[1:60], strict=False), *((names[100], x) for x in names[101:300]),
             *((rnd.choice(names[300:]), rnd.choice(names[300:])) for _ in range(250))]
    links += [*links[:20], (names[5], names[5])]
    want = {x: x for link in links for x in link}
    for a, b in links * 2:
        low, high = sorted((want[a], want[b]))
        want = {x: low if y == high else y for x, y in want.items()}
    frame = spark.createDataFrame(links, "a long, b long").repartition(5)
    rows = method(frame).collect()
    assert len(rows) == len(want)
    assert {r.node: r.component for r in rows} == want
    assert method(frame.limit(0)).count() == 0
