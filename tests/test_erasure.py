from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shopstrata.cli import main
from shopstrata.jobs.erasure import list_stale_folders, erase_inactive_customers
from shopstrata.plans.upkeep import ERASURE_CUT_OFF, customer_erasure
from shopstrata.sources.history import read_history, list_snapshot_dates, upsert_scores
from shopstrata.sources.shop import Export
from shopstrata.sources.warehouse import Warehouse
from shopstrata.tables import CUSTOMERS, ORDERS, RFM_SNAPSHOTS
from tests.support import (
    make_df,
    sort_rows,
    collect_sorted_rows,
    stopping_at_commit,
    write_export,
)

DAY_BEFORE_CUT_OFF = ERASURE_CUT_OFF - timedelta(days=1)
MAY, JUNE = date(2025, 5, 31), date(2025, 6, 30)

# Synthetic customers: 1 last ordered the day before the cut-off and 2 never ordered.
# On the cut-off date, 3 has a cancelled order and 4 signed up.
CUSTOMER_ROWS = [
    (
        customer_id,
        f"Last{customer_id}",
        f"First{customer_id}",
        f"c{customer_id}@shop.test",
        f"060{customer_id}",
        "East",
        f"0100{customer_id}",
        signup_date,
    )
    for customer_id, signup_date in enumerate(
        [DAY_BEFORE_CUT_OFF, DAY_BEFORE_CUT_OFF, DAY_BEFORE_CUT_OFF, ERASURE_CUT_OFF],
        start=1,
    )
]
ORDER_ROWS = [
    (1, 1, DAY_BEFORE_CUT_OFF, Decimal(10), "delivered"),
    (2, 3, ERASURE_CUT_OFF, Decimal(5), "cancelled"),
]
# Customer ID 9 has no row in the customers table.
SCORE_KEYS = [(1, MAY), (1, JUNE), (3, JUNE), (9, JUNE)]
SCORE_ROWS = [
    (customer_id, 5, 1, Decimal(10), 1, 1, 1, 3, "Inactifs", snapshot_date)
    for customer_id, snapshot_date in SCORE_KEYS
]
ERASED_CUSTOMER_ROWS = [
    (
        customer_id,
        "",
        "",
        f"{customer_id}@erased.invalid",
        None,
        "East",
        None,
        DAY_BEFORE_CUT_OFF,
    )
    for customer_id in (1, 2)
] + CUSTOMER_ROWS[2:]


@pytest.fixture
def stored(spark, warehouse) -> Warehouse:
    warehouse.replace(
        {
            CUSTOMERS: make_df(spark, CUSTOMERS, CUSTOMER_ROWS),
            ORDERS: make_df(spark, ORDERS, ORDER_ROWS),
        }
    )
    upsert_scores(warehouse, make_df(spark, RFM_SNAPSHOTS, SCORE_ROWS))
    return warehouse


def collect_customers_and_history(warehouse: Warehouse) -> tuple[list, list]:
    return collect_sorted_rows(warehouse.customers), collect_sorted_rows(
        read_history(warehouse)
    )


def find_files_with_personal_data(root: str) -> list[str]:
    """Return all Parquet files, current or stale, that contain customer 1's name or scores."""

    def has_personal_data(row: dict) -> bool:
        return row.get("last_name") == "Last1" or (
            "rfm_score" in row and row["customer_id"] == 1
        )

    files = Path(root).rglob("*.parquet")
    return [
        str(file)
        for file in files
        if any(map(has_personal_data, pq.ParquetFile(file).read().to_pylist()))
    ]


def test_erasure_is_atomic_idempotent_and_limited_to_inactive_customers(stored):
    with stopping_at_commit(stored.root, committed=False):
        erase_inactive_customers(stored, stored, ERASURE_CUT_OFF)
    assert collect_customers_and_history(stored) == (
        CUSTOMER_ROWS,
        sort_rows(SCORE_ROWS),
    )

    for _ in range(2):
        assert collect_sorted_rows(
            erase_inactive_customers(stored, stored, ERASURE_CUT_OFF)
        ) == [(1,), (2,)]
        assert collect_customers_and_history(stored) == (
            ERASED_CUSTOMER_ROWS,
            SCORE_ROWS[2:],
        )
    assert (
        list_snapshot_dates(stored) == [JUNE]
        and collect_sorted_rows(stored.orders) == ORDER_ROWS
    )


def test_erase_command_lists_all_stale_folders_with_personal_data(stored, capsys):
    main(["erase", str(ERASURE_CUT_OFF), "--warehouse", stored.root])
    stale_folders = tuple(list_stale_folders(stored))
    pii_files = find_files_with_personal_data(stored.root)
    stdout = capsys.readouterr().out
    assert pii_files and all(file.startswith(stale_folders) for file in pii_files)
    assert "Erased 2 customers" in stdout and all(
        folder in stdout for folder in stale_folders
    )


def test_erasure_from_export_preserves_other_customers_history(spark, stored, tmp_path):
    export = Export(
        spark,
        write_export(
            tmp_path / "export", {CUSTOMERS: CUSTOMER_ROWS, ORDERS: ORDER_ROWS}
        ),
    )
    erase_inactive_customers(export, stored, ERASURE_CUT_OFF)
    assert collect_customers_and_history(stored) == (
        ERASED_CUSTOMER_ROWS,
        SCORE_ROWS[2:],
    )


def test_erased_values_are_never_written_to_new_warehouse(spark, tmp_path):
    export = write_export(
        tmp_path / "export", {CUSTOMERS: CUSTOMER_ROWS, ORDERS: ORDER_ROWS}
    )
    output = str(tmp_path / "erased")
    assert collect_sorted_rows(customer_erasure(spark, export, output)) == [
        (*row, row[0] <= 2, 0, 0) for row in ERASED_CUSTOMER_ROWS
    ]
    assert not find_files_with_personal_data(output) and not list_stale_folders(
        Warehouse(spark, output)
    )
