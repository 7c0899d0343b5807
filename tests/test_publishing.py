"""Test that publishing stored documents keeps their nodes distributed across tasks."""

from rxweave.plans.results import publish_collected_networks
from tests.compare import get_broadcast_join_keys, stored_steps


def test_publishing_does_not_broadcast_nodes(spark, odd_data, tmp_path):
    with stored_steps() as steps:
        index = publish_collected_networks(spark, odd_data, str(tmp_path))
    assert not index.filter("n_edges > 0").isEmpty()
    assert not any(
        keys & {"low_id", "high_id"} for keys in get_broadcast_join_keys(steps)
    )
