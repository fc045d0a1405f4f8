from __future__ import annotations

import random

import pytest

from holdfast.llm.components import EDGE_FIELDS, connected_components
from tests.llm.support import reference_components, make_df
from tests.support import LARGE_DATA_SPARK_CONF, session_settings

_generator = random.Random(0)
_shuffled = _generator.sample(range(-300, 300), 600)
GRAPHS = {
    "nothing": [],
    "loops and repeats": [(1, 1), (2, 3), (3, 2), (2, 3)],
    "ordered path": [(node, node + 1) for node in range(500)],
    "shuffled path": list(zip(_shuffled, _shuffled[1:])),
    "hub with the largest id": [(2**62, node) for node in range(2000)],
    "random": [
        (_generator.randrange(900), _generator.randrange(900)) for _ in range(500)
    ],
}


@pytest.mark.parametrize("links", GRAPHS.values(), ids=GRAPHS)
def test_labels_nodes_with_min_id_in_component(spark, links):
    with session_settings(spark, LARGE_DATA_SPARK_CONF):
        actual = sorted(
            map(
                tuple,
                connected_components(make_df(spark, links, EDGE_FIELDS)).collect(),
            )
        )
    expected = reference_components({node for edge in links for node in edge}, links)
    assert actual == sorted(
        (node, min_id) for node, min_id in expected.items() if node != min_id
    )
