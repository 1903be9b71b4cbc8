"""Anonymise long-inactive customers and delete their score history.

Their orders are retained, so sales figures stay complete and a later scoring run rescores them by id only.
Published reports show the old names until they are republished, and quarantined batch rows are not modified.
"""

from datetime import date

from pyspark.sql import DataFrame

from shopstrata.operators.erasure import anonymise_customers, find_inactive_customers
from shopstrata.session import resolve_hadoop_path, materialise, run_concurrently
from shopstrata.sources.history import overwrite_history
from shopstrata.sources.shop import Shop
from shopstrata.sources.warehouse import Warehouse
from shopstrata.tables import CUSTOMERS, RFM_SNAPSHOTS


def erase_inactive_customers(
    shop: Shop, warehouse: Warehouse, cutoff_date: date
) -> DataFrame:
    """Anonymise the customers from :func:`find_inactive_customers`, delete their history and return their ids.

    Both tables are committed atomically, so an interrupted run can be retried, and reruns are idempotent.
    Rankings are not recomputed. A new ``warehouse`` never contains the erased values. An in-place erasure hides
    them from readers, but they stay on disk until the folders from :func:`list_stale_folders` are deleted.
    """
    with warehouse.change() as txn:
        customers = shop.customers
        history_source = shop.source_of(RFM_SNAPSHOTS)
        history = (
            history_source.read(RFM_SNAPSHOTS)
            if history_source.has(RFM_SNAPSHOTS)
            else txn.read(RFM_SNAPSHOTS)
        )
        inactive_ids = materialise(
            find_inactive_customers(customers, shop.orders, cutoff_date), "erased"
        )
        run_concurrently(
            warehouse.spark,
            lambda: txn.replace(
                {CUSTOMERS: anonymise_customers(customers, inactive_ids)}
            ),
            lambda: overwrite_history(
                txn, history.join(inactive_ids, "customer_id", "left_anti")
            ),
        )
    return inactive_ids


def list_stale_folders(warehouse: Warehouse) -> list[str]:
    """List superseded or uncommitted customer and history folders for a retention job to delete."""

    def has_data(folder: str) -> bool:
        fs, path = resolve_hadoop_path(warehouse.spark, folder)
        return fs.getContentSummary(path).getLength() > 0

    prefixes = tuple(
        f"{warehouse.root}/tables/{table.name}/" for table in (CUSTOMERS, RFM_SNAPSHOTS)
    )
    return [
        folder
        for folder in warehouse.unused_folders()
        if folder.startswith(prefixes) and has_data(folder)
    ]
