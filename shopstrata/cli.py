"""Run the jobs from the command line: ``python -m shopstrata --help``."""

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions.dates import month_ends
from shopstrata.functions.segments import SEGMENTS, register_segment_function
from shopstrata.jobs import (
    application,
    dashboard,
    erasure,
    loads,
    lookups,
    reporting,
    scoring,
    upkeep,
)
from shopstrata.operators import maintenance
from shopstrata.plans.catalogue import all_queries
from shopstrata.session import get_or_create_session
from shopstrata.sources.database import Database
from shopstrata.sources.history import RefusedScores
from shopstrata.sources.product_search import ProductSearch
from shopstrata.sources.shop import Export, OverlaySource, Shop
from shopstrata.sources.warehouse import Warehouse
from shopstrata.streaming import orders, products, scores
from shopstrata.streaming.intake import IngestedTable
from shopstrata.tables import (
    BATCH_TABLES,
    LOOKUP_RESPONSES,
    ORDER_CHANGES,
    ORDER_LINES,
    ORDERS,
    SHOP_TABLES,
    Table,
)

_SHOWN_ROWS = 30
_SCORE_VIOLATIONS = "score_violations"
_BATCH_TABLES_BY_NAME = {table.name: table for table in BATCH_TABLES}
_LANDED_TABLES = {f"landed_{table.name}": table for table in BATCH_TABLES}


class Invocation:
    """One call of the program: its options, and the sources and targets that they name."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self.spark = spark
        self.options = options

    def _folder(self, option: str) -> str:
        if folder := getattr(self.options, option):
            return folder
        raise SystemExit(f"{self.options.command} needs --{option}")

    @property
    def export(self) -> Export:
        return Export(self.spark, self._folder("export"))

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self._folder("warehouse"))

    @property
    def shop(self) -> Shop:
        """The source that --tables names; by default the warehouse's own tables, and the export's for the rest."""
        match self.options.tables, bool(self.options.warehouse), bool(
            self.options.export
        ):
            case "database", _, _:
                return Database.from_settings(self.spark)
            case None, True, True:
                return OverlaySource(self.warehouse.current(), self.export)
            case ("warehouse", _, _) | (None, True, False):
                return self.warehouse.current()
        return self.export

    @property
    def updated_shop(self) -> Shop:
        """What an update starts from. The warehouse's own tables always come first, or their rows would be lost."""
        return OverlaySource(self.warehouse.current(), self.shop)

    @property
    def answers(self) -> Export | None:
        return self.export if self.options.export else None

    @property
    def batches(self) -> dict[Table, DataFrame]:
        return self.export.batches(
            *(_BATCH_TABLES_BY_NAME[name] for name in self.options.only)
        )


def _show(rows: DataFrame) -> None:
    rows.show(_SHOWN_ROWS, truncate=False)


def _write_or_show(rows: DataFrame, folder: str | None) -> None:
    if folder:
        rows.write.parquet(folder)
    else:
        _show(rows)


def build(call: Invocation) -> None:
    """Rebuild the five tables from the stored rows and the export's batches."""
    seed = call.shop if call.options.tables else call.export
    loads.build_database(call.warehouse, seed, call.batches, call.options.delivery)
    _show(loads.summarise_database(call.warehouse.current()))


def load(call: Invocation) -> None:
    """Append the export's batches, quarantining bad rows or, with --strict, refusing them all."""
    warehouse = call.warehouse
    arguments = (warehouse, call.batches, call.options.delivery, call.shop.read_all())
    if not call.options.strict:
        loads.load_batches(*arguments)
    elif not (
        broken := loads.load_batches_strict(*arguments).filter("violations > 0")
    ).isEmpty():
        _show(broken)
        raise SystemExit(
            f"Nothing was loaded; the table {loads.VIOLATION_REPORT} lists the violations."
        )
    # A first load copies only the tables that get a batch, and those refer to the others.
    if missing := [
        table for table in SHOP_TABLES if not warehouse.current().parts(table)
    ]:
        warehouse.replace(call.shop.read_all(*missing))
    _show(loads.summarise_database(warehouse.current()))


def merge(call: Invocation) -> None:
    """Apply the export's change log to the orders, refusing bad changes. A deleted order takes its lines along."""
    judged = upkeep.apply_change_log(
        call.updated_shop, call.warehouse, call.export.order_changes
    )
    _show(judged.groupBy("outcome").count())


def delete(call: Invocation) -> None:
    """Delete orders together with their lines."""
    order_ids = call.spark.createDataFrame(zip(call.options.order_ids), "order_id long")
    upkeep.delete_orders(call.updated_shop, call.warehouse, order_ids)


def erase(call: Invocation) -> None:
    """Erase the names, contact details and scores of the customers who have been silent since a day."""
    target = (
        Warehouse(call.spark, call.options.into)
        if call.options.into
        else call.warehouse
    )
    erased = erasure.erase_inactive_customers(
        call.updated_shop, target, call.options.cut_off
    )
    print(f"Erased {erased.count()} customers in {target.root}.")
    if folders := erasure.list_stale_folders(target):
        print(
            "Their earlier values stay on disk until these folders are cleared:",
            *folders,
            sep="\n",
        )


def totals(call: Invocation) -> None:
    """Set every order's total to the sum of its lines."""
    corrected = upkeep.synchronise_order_totals(call.updated_shop, call.warehouse)
    _show(
        corrected.selectExpr(
            "count(*) orders",
            "count_if(correction <> 0) corrected",
            "sum(correction) correction",
        )
    )


def audit(call: Invocation) -> None:
    """Count the stored rows that break an integrity rule."""
    _show(maintenance.audit(call.shop.read_all()))


def reports(call: Invocation) -> None:
    """Publish the six sales reports."""
    _show(
        reporting.publish_reports(call.shop, call.warehouse, call.options.date)[
            "top_customers"
        ]
    )


def lookup(call: Invocation) -> None:
    """Ask the outside product search for the terms that lack a good answer."""
    search = ProductSearch(call.options.endpoint, connections=call.options.connections)
    _show(
        lookups.ingest_search_responses(
            call.shop, call.warehouse, search, answers=call.answers
        )
        .groupBy("http_status")
        .count()
    )


def score(call: Invocation) -> None:
    """Score all buyers for a date and store the scores in the history."""
    options = call.options
    try:
        run = scoring.run_scoring(
            call.shop,
            call.warehouse,
            options.date,
            options.enrich,
            sys.stdout,
            call.answers,
            options.guard,
        )
    except RefusedScores as refusal:
        _show(
            call.warehouse.publish({_SCORE_VIOLATIONS: refusal.violations})[
                _SCORE_VIOLATIONS
            ]
        )
        raise SystemExit(
            f"{refusal} The table {_SCORE_VIOLATIONS} lists the violations."
        ) from refusal
    if call.options.to_database:
        Database.from_settings(call.spark).upsert_scores(run.scores)


def backfill(call: Invocation) -> None:
    """Score the month ends of a year into the history, each from the orders placed by then."""
    added = scoring.backfill_history(
        call.shop.orders, call.warehouse, month_ends(call.options.year)
    )
    print(f"Scored {len(added)} dates.")


def charts(call: Invocation) -> None:
    """Publish the dashboard's filter choices and chart datasets."""
    _show(
        dashboard.refresh_dashboard(
            call.warehouse, call.options.segments, call.options.recency
        )["segment_counts"]
    )


def follow(call: Invocation) -> None:
    """Keep a table current from the files that land in the export."""
    stream = call.export.stream
    landed = call.export.landed
    warehouse = call.warehouse
    every = call.options.every
    match call.options.table:
        case "buyer_measures":
            running = scores.start_buyer_measures_stream(
                stream(ORDERS), warehouse, every
            )
        case "current_scores":
            running = scores.start_scores_stream(
                stream(ORDER_CHANGES), call.shop.orders, warehouse, every=every
            )
        case "order_states":
            running = orders.start_order_states_stream(
                stream(ORDER_CHANGES), warehouse, every
            )
        case "hourly_activity":
            running = orders.start_order_activity_stream(
                stream(ORDER_CHANGES), warehouse, every
            )
        case "order_totals":
            running = orders.start_order_totals_stream(
                stream(ORDERS), stream(ORDER_LINES), warehouse, every
            )
        case "city_sales":
            running = orders.start_city_sales_stream(
                stream(ORDER_LINES), call.shop, warehouse, every, landed(ORDER_LINES)
            )
        case name if table := _LANDED_TABLES.get(name):
            running = IngestedTable(warehouse, table).follow(
                stream(table.batch), call.shop, every, landed(table.batch)
            )
        case "product_findings":
            running = products.start_product_findings_stream(
                stream(LOOKUP_RESPONSES), call.shop.products, warehouse, every
            )
        case unknown:
            raise SystemExit(f"No stream keeps a table named {unknown}.")
    running.awaitTermination()


def sql(call: Invocation) -> None:
    """Run SQL over the warehouse's tables, with the segment function at hand, and show or save the result."""
    call.warehouse.register_views()
    version = call.warehouse.current()
    for running in (
        scores.BUYER_MEASURES,
        products.PRODUCT_FINDINGS,
        *orders.INCREMENTAL_TABLES,
    ):
        running.read(version).createOrReplaceTempView(running.table.name)
    for table in BATCH_TABLES:
        intake = IngestedTable(call.warehouse, table)
        intake.landed().createOrReplaceTempView(f"landed_{table.name}")
        intake.quarantined().createOrReplaceTempView(f"quarantined_{table.name}")
    register_segment_function(call.spark)
    if reporting.SCORED_CUSTOMERS_VIEW in call.options.statement.lower():
        reporting.register_scored_customers(version)
    _write_or_show(call.spark.sql(call.options.statement), call.options.save)


def query(call: Invocation) -> None:
    """Run a ready-made query over the export, and show or save its result."""
    _write_or_show(
        all_queries()[call.options.name](call.spark, call.export.folder),
        call.options.save,
    )


def everything(call: Invocation) -> None:
    """Build the tables from the export, then report, enrich, score and publish the charts."""
    export = call.export
    answers = (
        {"export": export.lookup_responses} if export.has(LOOKUP_RESPONSES) else {}
    )
    _show(
        application.run_all_stages(
            export, call.warehouse, call.options.date or date.today(), answers
        )
    )


def build_parser() -> argparse.ArgumentParser:
    program = argparse.ArgumentParser(
        prog="shopstrata", description="Customer analytics for a web shop on Spark."
    )
    commands = program.add_subparsers(dest="command", required=True)

    def command(run: Callable[[Invocation], None]) -> Callable[..., object]:
        sub = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        sub.add_argument(
            "--export", help="folder of exported tables, batches and feeds"
        )
        sub.add_argument("--warehouse", help="folder that jobs write their tables to")
        sources = ["export", "warehouse", "database"]
        sub.add_argument(
            "--tables",
            choices=sources,
            help="where to read the shop's tables (default: warehouse first)",
        )
        return sub.add_argument

    day = {
        "type": date.fromisoformat,
        "help": "the date to measure recency from (default: today)",
    }
    for job in (build, load):
        option = command(job)
        option(
            "delivery",
            help="a name for these batches; the same name is never loaded twice",
        )
        option(
            "--only",
            nargs="+",
            choices=_BATCH_TABLES_BY_NAME,
            default=(),
            help="the batches to take (default: all)",
        )
        if job is load:
            option("--strict", action="store_true")
    for job in (merge, totals, audit):
        command(job)
    command(delete)("order_ids", nargs="+", type=int, metavar="ORDER_ID")
    for job in (reports, everything):
        command(job)("--date", **day)

    option = command(erase)
    option(
        "cut_off",
        type=date.fromisoformat,
        help="customers who signed up or ordered from this day on are kept",
    )
    option(
        "--into",
        metavar="FOLDER",
        help="write the erased customers and history to this new warehouse instead",
    )

    option = command(lookup)
    option("endpoint", help="address of the search service")
    option("--connections", type=int, default=ProductSearch.connections)

    option = command(score)
    option("--date", **day)
    option("--enrich", action=argparse.BooleanOptionalAction, default=True)
    option(
        "--guard",
        action="store_true",
        help="store nothing if a customer is unknown or an amount oversized",
    )
    option(
        "--to-database",
        action="store_true",
        help="also upsert the scores into the configured database",
    )

    command(backfill)("year", type=int)

    option = command(charts)
    option("--segments", nargs="+", choices=SEGMENTS, default=())
    option("--recency", nargs=2, type=int, default=(), metavar=("FROM", "TO"))

    option = command(follow)
    option("table", help="the table to keep, such as order_states or current_scores")
    option(
        "--every",
        help="keep running, with a batch at this interval, such as '30 seconds'",
    )

    save = {"metavar": "FOLDER", "help": "write the whole result to this new folder"}
    option = command(sql)
    option("statement")
    option("--save", **save)

    option = command(query)
    option("name", choices=all_queries(), metavar="NAME", help="one of: %(choices)s")
    option("--save", **save)
    return program


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    options.run(Invocation(get_or_create_session(), options))
