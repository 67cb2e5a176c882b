"""Test that an export rewrites only the monthly partitions whose events changed."""

from datetime import date

from callsheet.functions.frames import create_literal_df
from callsheet.sources.warehouse import Warehouse
from tests.compare import to_sorted_tuples
from tests.made_up import EXAMPLE_TABLES, make_event

SCHEMA = "event_timestamp timestamp, user_id string, organization_id string"


def month_folders(warehouse: Warehouse) -> dict[str, str]:
    return {
        path.rpartition("month=")[2][:7]: path
        for path in warehouse.folders("clean_events")
    }


def get_rewritten_months(
    previous_paths: dict[str, str], warehouse: Warehouse
) -> list[str]:
    return [
        month
        for month, path in month_folders(warehouse).items()
        if previous_paths.get(month) != path
    ]


def test_export_rewrites_only_changed_partitions(strained, tmp_path):
    warehouse = Warehouse(strained, str(tmp_path))

    def export(*events: tuple, schema: str = SCHEMA) -> list[str]:
        previous_paths = (
            month_folders(warehouse) if warehouse.has("clean_events") else {}
        )
        columns = ("event_timestamp", "user_id", "organization_id")
        rows = [
            dict(zip(columns, [month and f"2026-0{month}-01T00:00:00Z", *ids]))
            for month, *ids in events
        ]
        events_df = create_literal_df(strained, rows, schema)
        assert to_sorted_tuples(
            warehouse.replace("clean_events", events_df)
        ) == to_sorted_tuples(events_df)
        return get_rewritten_months(previous_paths, warehouse)

    january = (1, "x", None)
    february = (2, "x", "y")
    undated = (None, "x", "y")
    assert export(january, february, undated) == ["0001-01", "2026-01", "2026-02"]
    assert export(undated, february, january) == []
    assert export((1, None, "x"), february, undated) == ["2026-01"]
    assert export(february, february, february) == ["2026-02"]
    assert export(february, february, february, schema=f"{SCHEMA}, more int") == [
        "2026-02"
    ]
    assert export() == []
