import random

import pytest

from seatledger.operators.components import connected_components
from seatledger.plans.admissions.families import assign_households
from tests.building import EXPORT_SCHEMA, assert_rows, make_df, collect_tuples

RNG = random.Random(11)
GRAPHS = {
    "long chain": [(n, n + 1) for n in range(600)],
    "star around the largest id": [(n, 999) for n in range(300)],
    "sparse": [
        (RNG.randrange(-200, 200), RNG.randrange(-200, 200)) for _ in range(220)
    ],
    "loops and repeats": [(1, 1), (2, 3), (3, 2), (2, 3)],
    "no edges": [],
}


@pytest.mark.side_by_side
@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_connected_components_match_disjoint_set_reference(edges):
    expected = set()
    for edge in edges:
        overlapping = {group for group in expected if group & set(edge)}
        expected = expected - overlapping | {frozenset(edge).union(*overlapping)}

    node_labels = collect_tuples(
        connected_components(make_df("a bigint, b bigint", edges))
    )
    nodes_by_component = {}
    for node, component in node_labels:
        nodes_by_component.setdefault(component, set()).add(node)
    assert set(map(frozenset, nodes_by_component.values())) == expected
    assert len(node_labels) == sum(map(len, expected))


def test_households_match_on_email_or_phone_but_not_across_contact_types():
    # Synthetic contact details.
    contacts = [
        (5, " Kin@Example.org", None),
        (4, "kin@example.org", "(999) 01"),
        (3, "", "+999-01"),
        (2, "99901", "none"),
        (1, " ", "n/a"),
        (None, "99901", "99901"),
    ]
    columns = ["student_id", "guardian_email", "guardian_phone"]
    export_df = make_df(EXPORT_SCHEMA, [dict(zip(columns, row)) for row in contacts])
    assert_rows(
        assign_households(export_df),
        [(5, 3, 3), (4, 3, 3), (3, 3, 3), (2, 2, 1), (1, 1, 1)],
    )
