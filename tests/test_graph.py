"""Chain resolution and connected components against brute force."""

import random

from fleetbook.operators.graph import connected_components, resolve_chains
from fleetbook.plans.fuel import station_alias_groups


def brute_chains(pointers):
    out = {}
    for start in pointers:
        path, seen = [start], {start: 0}
        while True:
            nxt = pointers[path[-1]]
            if nxt is None or nxt not in pointers:
                out[start] = (path[-1], len(path) - 1)
                break
            if nxt in seen:
                cycle = path[seen[nxt]:]
                root = min(cycle)
                out[start] = (root, path.index(root))
                break
            seen[nxt] = len(path)
            path.append(nxt)
    return out


def test_chains_match_brute_force(spark):
    rnd = random.Random(7)
    ids = list(range(1, 121))
    pointers = {}
    for i in ids:
        roll = rnd.random()
        pointers[i] = None if roll < 0.3 else (rnd.choice(ids) if roll < 0.9 else 500 + i)
    pointers[7], pointers[8], pointers[9] = 8, 9, 7           # a cycle of three
    pointers[10] = 10                                           # points to itself
    df = spark.createDataFrame(list(pointers.items()), "id long, rel long")
    got = {r.id: (r.root_id, r.depth) for r in resolve_chains(df, "id", "rel").collect()}
    assert got == brute_chains(pointers)


def brute_components(n, edges):
    parent = list(range(n + 1))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for v in range(1, n + 1):
        members = [u for u in range(1, n + 1) if find(u) == find(v)]
        comp[v] = min(members)
    return comp


def test_components_match_brute_force(spark):
    rnd = random.Random(3)
    n = 80
    edges = [(rnd.randint(1, n), rnd.randint(1, n)) for _ in range(50)]
    nodes = spark.createDataFrame([(v,) for v in range(1, n + 1)], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    got = {r.id: r.component for r in connected_components(nodes, e).collect()}
    assert got == brute_components(n, edges)


def test_station_groups_follow_chains(spark):
    # Made-up stations: 1-2 share a name, 2-3 an address, 4 alone, 5 has no address.
    rows = [(1, "Gas One", "1 Main", None, "X", "Y", "111"),
            (2, " gas one ", "9 Side", None, "X", "Y", "222"),
            (3, "Other", "9 SIDE ", None, "X", "Y", "222"),
            (4, "Lone", "5 Hill", None, "X", "Y", "333"),
            (5, "Gäs One", None, None, None, None, None)]
    st = spark.createDataFrame(rows, "station_id long, name string, address1 string, "
                                     "address2 string, city string, state string, zip_code string")
    got = {r.station_id: (r.group_id, r.group_size) for r in station_alias_groups(st).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1)}
