"""Connected components of small graphs, compared with a plain search."""

import random

from heedline.llm.components import components


def plain_components(links):
    least = {node: node for link in links if link[0] != link[1] for node in link}
    for _ in least:
        for a, b in links:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    return least


def test_paths_stars_cycles_and_repeats(spark):
    rng = random.Random(5)
    path = list(range(100, 130))
    rng.shuffle(path)
    links = list(zip(path, path[1:]))
    links += [(50, n) for n in range(40, 60)] + [(1, 2), (2, 3), (3, 1), (2, 1), (1, 2), (-7, 8), (9, 9)]
    links += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    found = components(spark.createDataFrame(links, "node long, other long")).collect()
    assert len(found) == len({row["node"] for row in found})
    assert {row["node"]: row["component"] for row in found} == plain_components(links)


def test_no_links(spark):
    assert components(spark.createDataFrame([], "node long, other long")).collect() == []
