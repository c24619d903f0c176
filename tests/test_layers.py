"""Tests for merge-on-read tables that store changes as delta layers."""

from functools import partial

import pytest

from tests.support import create_df, collect_sorted_rows, count_rows_on_disk
from vanebook.operators.latest import latest_per_key
from vanebook.sources import layers
from vanebook.sources.layers import LayeredTable
from vanebook.sources.store import partition_by_hash

SCHEMA = "key BIGINT, version INT"


@pytest.fixture
def table(warehouse, monkeypatch):
    monkeypatch.setattr(layers, "MAX_LAYERS", 3)
    return LayeredTable(
        warehouse.table("t", partition_by_hash("key", 2)),
        ["key"],
        partial(latest_per_key, order=["version"]),
    )


def test_compacts_small_delta_layers_without_rewriting_base_layer(
    spark, table, monkeypatch
):
    expected = dict.fromkeys(range(20_000), 0)
    table.stored.replace(create_df(spark, SCHEMA, expected.items()))
    for batch_id, version in enumerate([3, 1, 6, 2, 5, 4]):
        changes = dict.fromkeys(range(version, version + 10), version)
        table.add(create_df(spark, SCHEMA, changes.items()), batch_id)
        expected |= {key: max(version, expected[key]) for key in changes}
    assert (
        max(map(len, table.stored.paths().values())) <= 3
        and table.stored.last_batch() == 5
    )
    assert count_rows_on_disk(table.stored.folder.path) < 20_200
    assert collect_sorted_rows(table.read()) == sorted(expected.items())
    monkeypatch.setattr(layers, "MAX_BROADCAST_KEYS", 0)
    assert collect_sorted_rows(table.read()) == sorted(expected.items())


def test_compacts_base_layer_when_deltas_exceed_its_size(spark, table):
    table.stored.declare(SCHEMA)
    for version in range(4):
        table.add(create_df(spark, SCHEMA, [(key, version) for key in range(50)]))
    assert collect_sorted_rows(table.stored.read()) == [(key, 3) for key in range(50)]
