import pytest

from classmill.operators import upsert
from classmill.sources.tables import create_small_dataframe
from tests.support import collect_sorted_tuples

SCHEMA = "key int, time int, value string"
INITIAL_ROWS = [(key, 5, "first") for key in range(100)]


@pytest.fixture
def table(spark, store):
    table = upsert.KeyedTable(store, "current", "key")
    table.merge(create_small_dataframe(spark, INITIAL_ROWS, SCHEMA))
    return table


def test_small_upserts_apply_without_rewriting_base_table(spark, store, table):
    table.merge(
        create_small_dataframe(
            spark, [(0, 6, "newer"), (1, 4, "late"), (-1, None, "new")], SCHEMA
        )
    )
    table.merge(
        create_small_dataframe(
            spark, [(0, 6, "newer"), (1, None, "timeless"), (2, 5, "tie")], SCHEMA
        )
    )
    merged_rows = [(-1, None, "new"), (0, 6, "newer"), (1, 5, "first"), (2, 5, "tie")]
    assert collect_sorted_tuples(table.read()) == merged_rows + INITIAL_ROWS[3:]
    assert collect_sorted_tuples(store.read("current")) == INITIAL_ROWS


def test_large_upsert_triggers_compaction(spark, store, table):
    updates = [(key, 6, "newer") for key in range(20)]
    table.merge(create_small_dataframe(spark, updates * 2, SCHEMA))
    assert (
        collect_sorted_tuples(store.read("current"))
        == collect_sorted_tuples(table.read())
        == updates + INITIAL_ROWS[20:]
    )


def test_many_small_upserts_trigger_compaction(spark, store, table, monkeypatch):
    monkeypatch.setattr(upsert, "MOST_PENDING_DELIVERIES", 2)
    for event_time in (7, 6):
        table.merge(create_small_dataframe(spark, [(0, event_time, "newer")], SCHEMA))
    assert collect_sorted_tuples(store.read("current")) == [
        (0, 7, "newer"),
        *INITIAL_ROWS[1:],
    ]
