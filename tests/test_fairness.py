"""Tests for reports that flag observers who may have too few or too many points."""

from itertools import count

from fieldtally.plans import audit, people
from fieldtally.schemas import IDENTIFICATIONS, OBSERVATIONS, ROSTER, STUDENT_IDENTITIES
from tests.support import rows, sighting


def test_unmatched_observers_suggests_person_with_mistyped_login(contest):
    logins = ["ana", "ben", "ben", "cy", "stranger", None]
    contest.add(OBSERVATIONS, [sighting(n, login) for n, login in enumerate(logins)])
    contest.add(ROSTER, [{"id": "a"}, {"id": "b", "inat_login": " BEN "}, {"id": "c"}])
    identities = [
        ("a", "inat", "ana"),
        ("c", "inat", "cy", False),
        ("c", "inat", "Ben", True),
    ]
    contest.add(STUDENT_IDENTITIES, identities)
    assert rows(contest.run(people.unmatched_observers)) == [
        ("ben", 2, 2, "b"),
        ("cy", 1, 1, "c"),
        ("stranger", 1, 0, None),
    ]


def test_rings_are_connected_components_of_mutual_confirmers(contest):
    ids_by_login = {
        login: range(10 * n, 10 * n + 4)
        for n, login in enumerate(["", "ana", "ben", "cy"])
    }
    stored_rows = [
        sighting(n, login, quality_grade="research")
        for login in ids_by_login
        for n in ids_by_login[login]
    ]
    contest.add(OBSERVATIONS, stored_rows)
    id_sequence = count()

    def make_identifications(login, obs_ids, taxon=1, is_current=None):
        return [
            (next(id_sequence), obs_id, login, taxon, is_current) for obs_id in obs_ids
        ]

    edges = [("", "ana"), ("ana", ""), ("ana", "ben"), ("ben", "ana"), ("ben", "cy")]
    identifications = [
        row
        for login, owner in edges
        for row in make_identifications(login, ids_by_login[owner][:3])
    ]
    first, second, third, fourth = ids_by_login["ben"]
    # Two distinct observations are too few to form an edge, even with repeated confirmations.
    identifications += make_identifications(
        "cy", [first, first, second]
    ) + make_identifications("ben", ids_by_login["ben"])
    identifications += make_identifications(
        "cy", [third], taxon=2
    ) + make_identifications("cy", [fourth], is_current=False)
    contest.add(IDENTIFICATIONS, identifications + identifications[:5])
    assert rows(contest.run(audit.confirmation_rings)) == [
        ("", "", 3, 1, 4, 3),
        ("ana", "", 3, 2, 4, 3),
        ("ben", "", 3, 1, 4, 1),
    ]
