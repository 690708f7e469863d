"""Run any job or report from the command line: ``python -m tillbook <name> --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from tillbook.clock import get_local_now
from tillbook.jobs import (
    archives,
    cleanup,
    frozen_prices,
    incremental,
    loading,
    merges,
    month_close,
    nightly,
    product_codes,
    relational,
    repairs,
)
from tillbook.learning import anomalies, customers, forecasts, suggestions
from tillbook.plans.credit import accounts
from tillbook.plans.credit.model import credit_by_customer
from tillbook.plans.finance import cash, expenses, profit
from tillbook.plans.finance.model import monthly_finance
from tillbook.plans.quality import (
    arrivals,
    constraints,
    duplicates,
    ids,
    pricing,
    profile,
)
from tillbook.plans.sales import baskets, cube, prices, products, traffic
from tillbook.plans.sales.model import sales_detail
from tillbook.plans.stock import audit, levels, snapshots
from tillbook.plans.stock.model import inventory_status, simple_stock
from tillbook.session import build_session
from tillbook.sources.csv_files import import_exports
from tillbook.streaming import alerts, catalog, ingest, totals

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        nightly.daily_refresh,
        nightly.export_for_bi,
        nightly.stable_dashboard_tables,
        month_close.close_preview,
        month_close.close_month,
        month_close.month_end_cycle,
        incremental.incremental_finance_refresh,
        import_exports,
        sales_detail,
        inventory_status,
        monthly_finance,
        credit_by_customer,
        simple_stock,
        cleanup.clean_sales,
        cleanup.clean_lines,
        cleanup.clean_products,
        cleanup.clean_expenses,
        frozen_prices.freeze_prices,
        frozen_prices.frozen_price_refresh,
        loading.load_new_sheets,
        loading.load_and_close,
        loading.sync_exports,
        archives.archive_by_month,
        relational.load_relational_model,
        product_codes.merge_product_codes,
        repairs.purge_ghost_rows,
        repairs.repair_repeated_lines,
        merges.catalog_upsert,
        merges.merge_sales_by_key,
        constraints.check_sales_constraints,
        constraints.check_master_constraints,
        constraints.cells_to_fix,
        profile.column_profile,
        ids.find_orphans,
        ids.sale_id_gaps,
        ids.barcode_repair,
        pricing.subtotal_audit,
        pricing.stale_price_audit,
        arrivals.late_sales,
        arrivals.verify_archive,
        duplicates.repeated_sales,
        duplicates.customer_name_groups,
        duplicates.duplicate_products,
        profit.net_profit_kpi,
        profit.profit_trend,
        profit.break_even_day,
        profit.category_net_profit,
        profit.profit_bridge,
        cash.monthly_income,
        cash.monthly_expenses,
        cash.daily_cash_close,
        cash.revenue_reconciliation,
        expenses.expense_breakdown,
        expenses.missing_fixed_expenses,
        expenses.duplicate_expenses,
        cube.sales_cube,
        products.top_products,
        products.product_abc,
        products.below_cost_sales,
        products.approx_best_sellers,
        traffic.hourly_traffic,
        traffic.approx_ticket_quantiles,
        traffic.approx_monthly_reach,
        prices.price_history,
        prices.margin_erosion,
        prices.price_elasticity,
        baskets.basket_pairs,
        baskets.frequent_baskets,
        accounts.credit_aging,
        accounts.credit_statement,
        accounts.credit_cohorts,
        levels.stock_alerts,
        levels.inventory_valuation,
        levels.reorder_list,
        levels.dead_stock,
        levels.probable_stockouts,
        audit.reconcile_stock,
        audit.stock_count_sample,
        audit.stock_ledger,
        audit.unusual_quantities,
        snapshots.last_closing_stock,
        snapshots.units_sold_since_close,
        snapshots.snapshot_rollforward,
        snapshots.stock_turnover,
        snapshots.rebuild_snapshots,
        ingest.ingest_new_rows,
        totals.stream_hourly_sales,
        totals.stream_daily_profit,
        totals.stream_stock_status,
        totals.stream_credit_totals,
        alerts.stream_unmatched_lines,
        catalog.stream_catalog_history,
        forecasts.demand_forecast,
        forecasts.traffic_forecast,
        suggestions.category_suggestions,
        suggestions.expense_type_suggestions,
        customers.customer_segments,
        customers.credit_lapse_risk,
        anomalies.suspicious_sales,
    )
}

_HELP = {
    "location": "the folder that holds the shop's sheets",
    "landing": "the folder in which new files land, with a subfolder for each sheet",
    "output": "where tables are written; without it, they go to scratch space and are discarded",
    "run_time": "shop-local time of the run, such as 2024-08-01T22:05",
    "close_time": "shop-local time up to which the close takes rows",
    "load_time": "shop-local time of arrival for the rows that have none",
}
_CONVERTERS = {datetime: datetime.fromisoformat, date: date.fromisoformat}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving arguments from the job's signature."""
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--time-zone", help="take times not given from this zone's clock"
        )
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print if not saving"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv``, and print or save its result."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    job, zone, save_path, num_rows = (
        args.pop(key) for key in ("job", "time_zone", "save", "show")
    )
    for name in ("run_time", "close_time", "load_time"):
        if name in args and not args[name]:
            if not zone:
                parser.error(f"{job} needs {_flag(name)} or --time-zone")
            args[name] = get_local_now(zone)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    job_kwargs = {name: value for name, value in args.items() if value is not None}
    result_df = JOBS[job](build_session(), **job_kwargs)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(num_rows, truncate=40)


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    required = parameter.default is inspect.Parameter.empty
    default = (
        None
        if required or parameter.default is None
        else f"default: {parameter.default}"
    )
    subparser.add_argument(
        parameter.name if required else _flag(parameter.name),
        type=_CONVERTERS.get(arg_type, arg_type),
        nargs="+" if get_origin(parameter.annotation) is Sequence else None,
        help=_HELP.get(parameter.name, default),
    )


def _flag(name: str) -> str:
    return "--" + name.replace("_", "-")
