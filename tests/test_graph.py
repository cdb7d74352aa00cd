"""Test graph operators against a reference breadth-first search, and the reports that use them."""

import json
import random
from collections import defaultdict

import pytest

from fieldtally.operators.graph import connected_components, transitive_closure
from fieldtally.plans import people, wildlife
from fieldtally.schemas import OBSERVATIONS, ROSTER, STUDENT_IDENTITIES
from tests.support import rows, sighting

pytestmark = pytest.mark.usefixtures("as_if_large")

RNG = random.Random(3)
SHUFFLED_NODES = RNG.sample(range(600), 600)
GRAPHS = {
    "empty": [],
    "long path": list(zip(SHUFFLED_NODES, SHUFFLED_NODES[1:])),
    "hub": [(0, leaf) for leaf in range(400)] + [(1_000, 1_000)],
    "sparse": [(RNG.randrange(500), RNG.randrange(500)) for _ in range(330)],
}


def reference_components(edges) -> dict:
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    reachable = {}
    for start in list(adjacency):
        visited, frontier = {start}, {start}
        while (
            frontier := set().union(*(adjacency[node] for node in frontier)) - visited
        ):
            visited |= frontier
        reachable[start] = frozenset(visited)
    return reachable


@pytest.mark.parametrize("shape", GRAPHS)
def test_connected_components_match_bfs(spark, shape):
    edges = GRAPHS[shape]
    nodes_by_component = defaultdict(list)
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    for node, component in rows(components_df):
        nodes_by_component[component].append(node)
    expected = set(reference_components(edges + [(b, a) for a, b in edges]).values())
    assert sorted(nodes_by_component.values()) == sorted(map(sorted, expected))


def test_transitive_closure_matches_bfs(spark):
    path_edges = [(node, node + 1) for node in range(40)]
    edges = [*path_edges, (40, 30), (5, 20), (100, 20), (7, 7), (200, 201), (201, 200)]
    closure_df = transitive_closure(
        spark.createDataFrame(edges, "source long, target long")
    )
    reachable = reference_components(edges)
    assert rows(closure_df) == sorted(
        (a, b) for a in reachable for b in reachable[a] if a != b
    )


def test_people_are_clustered_through_shared_and_renamed_logins(contest):
    logins = {
        "a": " Éva ",
        "b": None,
        "c": "renamed",
        "d": "",
        "e": " ",
        "f": "zero",
        "g": "nil",
    }
    contest.add(
        ROSTER,
        [{"id": person_id, "inat_login": login} for person_id, login in logins.items()],
    )
    identities = [
        ("b", "inat", "éva", False),
        ("b", "inat", "old", True),
        ("d", "other", "old", True),
        ("stranger", "inat", "old", True),
        ("stranger", "inat", "zero", True),
    ]
    contest.add(STUDENT_IDENTITIES, identities)
    accounts = [
        ("OLD", 7),
        ("renamed", 7),
        ("zero", 0),
        ("nil", 0),
        ("nil", None),
        ("old", None),
    ]
    contest.add(
        OBSERVATIONS,
        [
            sighting(obs_id, login, user_id=user_id)
            for obs_id, (login, user_id) in enumerate(accounts)
        ],
    )
    assert rows(contest.run(people.identity_clusters)) == [
        *((person_id, "a", 3) for person_id in "abc"),
        *((person_id, person_id, 1) for person_id in "defg"),
    ]


def test_hotspots_connect_diagonally_but_not_across_antimeridian(contest):
    dense_cells = [(-1, 0), (0, -1), (1, -2), (3, -2), (0, -23_040), (0, 23_039)]
    sparse_cells = [(2, -2), *((50, column) for column in range(20))]
    contest.add(
        OBSERVATIONS,
        [
            sighting(obs_id, latitude=(row + 0.5) / 128, longitude=(column + 0.5) / 128)
            for obs_id, (row, column) in enumerate(dense_cells * 3 + sparse_cells)
        ],
    )
    assert rows(contest.run(wildlife.hotspot_regions)) == sorted(
        [(*cell, 3, -1, 0, 3, 9) for cell in dense_cells[:3]]
        + [(*cell, 3, *cell, 1, 3) for cell in dense_cells[3:]]
    )


def test_leaf_taxa_use_lineages_from_all_observers(contest):
    def make_lineage_row(obs_id, *taxon_ids):
        taxon = {
            "id": taxon_ids[-1],
            "ancestors": [{"id": taxon_id} for taxon_id in taxon_ids[:-1]],
        }
        return sighting(obs_id, None, raw_json=json.dumps({"taxon": taxon}))

    lineage_rows = [
        make_lineage_row(1, 1, None, 2),
        make_lineage_row(2, 2, 3, None),
        make_lineage_row(3, 8, 9, 8),
    ]
    taxa_by_login = {
        "deep": [1, 3, 77],
        "coarse": [1],
        "cycle": [8, 9],
        "half": [8],
        "none": [None],
    }
    pairs = [(login, taxon) for login, taxa in taxa_by_login.items() for taxon in taxa]
    contest.add(
        OBSERVATIONS,
        lineage_rows + [sighting(n, *pair) for n, pair in enumerate(pairs, 10)],
    )
    assert rows(contest.run(wildlife.leaf_taxa_board)) == [
        ("coarse", 1, 1),
        ("cycle", 2, 0),
        ("deep", 3, 2),
        ("half", 1, 1),
    ]
