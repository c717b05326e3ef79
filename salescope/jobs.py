"""Runnable jobs: each reads the tables from a folder and runs one report, audit or load.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
``<table>.parquet`` per table (``dm_venta``, ``dm_cliente``, ``dm_material``,
``revenue_maestro_sku``, ``sku_carga``, ``venta_extracto``). It applies the default parameters
documented on the operator it calls and returns a DataFrame. Jobs that must persist a table
write it under a fresh run folder inside the session's shared checkpoint folder, and return what
they read back from it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import audits, customers, labels, near_keys, stored_totals
from salescope.operators import measure_rules as amount_rules
from salescope.operators.filters import scan_months
from salescope.plans import baskets, commercial, forecast, monthly, period_sizes, reports
from salescope.plans.scope import ALL_TERRITORIES, DEFAULT_SCOPE
from salescope.session import run_folder
from salescope.sources import layout, month_store, sinks, sku_upload
from salescope.sources.tables import (
    CUSTOMERS,
    MATERIALS,
    SALES,
    SALES_EXTRACT,
    SKU_UPLOAD,
    SKUS,
    load_star,
    read_named,
)

# ---------------------------------------------------------------------------------------------
# The monthly brand/pack report and its sizing.


def brand_pack_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly brand/pack report: 18 keys, seven sums and three per-case prices."""
    return reports.brand_pack_monthly(load_star(spark, tables_dir), DEFAULT_SCOPE)


def brand_pack_monthly_current_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly brand/pack report with each customer's current master row, so no line repeats."""
    return reports.brand_pack_monthly(load_star(spark, tables_dir), DEFAULT_SCOPE, customer_rows="latest")


def monthly_grain_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the monthly brand/pack report."""
    return reports.monthly_grain_size(load_star(spark, tables_dir), DEFAULT_SCOPE)


def monthly_grain_size_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of the monthly brand/pack report's row count."""
    return reports.monthly_grain_size_approx(load_star(spark, tables_dir), DEFAULT_SCOPE)


def report_size_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated rows of the brand/pack report for every run of months, from one stored summary per month."""
    summaries = period_sizes.monthly_summaries(load_star(spark, tables_dir), DEFAULT_SCOPE)
    path = run_folder(spark, "report_size_by_period")
    summaries.write.parquet(path)
    return period_sizes.size_periods(spark.read.schema(summaries.schema).parquet(path), DEFAULT_SCOPE)


def brand_pack_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily brand/pack report keyed by the customer's master gerencia."""
    return reports.brand_pack_daily(load_star(spark, tables_dir), DEFAULT_SCOPE)


def daily_grain_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the daily report keyed by the customer's master gerencia."""
    return reports.daily_grain_size(load_star(spark, tables_dir), DEFAULT_SCOPE)


def enriched_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoped lines with master attributes, written partitioned by mes and read back."""
    df = reports.enriched_lines(load_star(spark, tables_dir), DEFAULT_SCOPE)
    path = run_folder(spark, "enriched_lines")
    sinks.write_partitioned(df, path, "mes")
    return sinks.read_table(spark, path, df.schema)


def join_customer_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoped lines with the customer attributes of their sale month's snapshot."""
    return reports.lines_with_month_customer(load_star(spark, tables_dir), DEFAULT_SCOPE)


def grain_size_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of the customer x material x month grain of the enriched lines."""
    return reports.grain_size_any(load_star(spark, tables_dir), DEFAULT_SCOPE)


def priced_totals_at_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sums and prices per stored month, brand and pack of the enriched lines."""
    return reports.priced_totals_at_grain(load_star(spark, tables_dir), DEFAULT_SCOPE)


def report_inflation_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact totals per month beside the totals the monthly report sums."""
    return reports.report_inflation_check(load_star(spark, tables_dir), DEFAULT_SCOPE)


def sales_by_customer_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sums and prices by the current channel and sub-channel of each customer."""
    return reports.sales_by_customer_segment(load_star(spark, tables_dir), DEFAULT_SCOPE)


def sales_by_product_attribute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sums and prices by material family and revenue price segment."""
    return reports.sales_by_product_attribute(load_star(spark, tables_dir), DEFAULT_SCOPE)


def year_over_year_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume and net revenue per brand and month, 2026 beside 2025."""
    return reports.year_over_year_brand(load_star(spark, tables_dir), 2026, DEFAULT_SCOPE)


# ---------------------------------------------------------------------------------------------
# Fact-only totals.


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, SALES)


def customer_material_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sums per customer, material and stored month, written partitioned by mes and read back."""
    df = monthly.customer_material_month(_sales(spark, tables_dir), DEFAULT_SCOPE)
    path = run_folder(spark, "customer_material_month")
    sinks.write_partitioned(df, path, "mes")
    return sinks.read_table(spark, path, df.schema)


def discount_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discount parts and unexplained rest per month and gerencia."""
    return monthly.discount_breakdown_monthly(_sales(spark, tables_dir), DEFAULT_SCOPE)


def extended_measures_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sums of the other amount columns per month and gerencia."""
    return monthly.extended_measures_monthly(_sales(spark, tables_dir), DEFAULT_SCOPE)


def territory_basis_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals per at-sale territory, every territory."""
    return monthly.territory_basis_totals(_sales(spark, tables_dir), read_named(spark, tables_dir, CUSTOMERS), "at_sale")


def territory_basis_totals_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals per territory of the customer's current master row."""
    return monthly.territory_basis_totals(_sales(spark, tables_dir), read_named(spark, tables_dir, CUSTOMERS), "current")


def movement_policy_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals under the all, sales and net movement policies."""
    return monthly.movement_policy_totals(_sales(spark, tables_dir), DEFAULT_SCOPE)


def document_class_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals per SAP document class."""
    return monthly.document_class_totals(_sales(spark, tables_dir), DEFAULT_SCOPE)


def kpi_flag_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals of official-KPI lines beside the excluded ones."""
    return monthly.kpi_flag_split(_sales(spark, tables_dir), DEFAULT_SCOPE)


def weekly_territory_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly totals per territory using the stored week."""
    return monthly.weekly_territory_totals(_sales(spark, tables_dir), ALL_TERRITORIES)


def credit_note_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of gross sales reversed by credit notes per month and gerencia."""
    return monthly.credit_note_share(_sales(spark, tables_dir), ALL_TERRITORIES)


def active_customers_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct buying customers per month and gerencia."""
    return monthly.active_customers_monthly(_sales(spark, tables_dir))


def active_customers_monthly_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct buying customers per month and gerencia."""
    return monthly.active_customers_monthly_approx(_sales(spark, tables_dir))


def porte_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Porte per case beside the final price per case, per month and material."""
    return monthly.porte_comparison(_sales(spark, tables_dir), DEFAULT_SCOPE)


def customer_territory_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with lines booked under a gerencia other than their current one."""
    return monthly.customer_territory_moves(_sales(spark, tables_dir), read_named(spark, tables_dir, CUSTOMERS), ALL_TERRITORIES)


def sales_after_closure_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers billed after their closing date."""
    return monthly.sales_after_closure(_sales(spark, tables_dir), read_named(spark, tables_dir, CUSTOMERS))


# The line statuses kept as final and valid. That C alone is final is an assumption.
VALID_LINE_STATUSES = ("C",)


def valid_line_status_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact lines whose status is a final, valid billing status."""
    return monthly.valid_lines(_sales(spark, tables_dir), VALID_LINE_STATUSES)


# ---------------------------------------------------------------------------------------------
# Coverage, turnover, prices and growth.


def brand_coverage_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each gerencia's buying customers that bought each brand, per month."""
    return commercial.brand_coverage(_sales(spark, tables_dir), read_named(spark, tables_dir, SKUS))


def customer_lifecycle_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers won, kept, recovered and lost each month, with their net revenue."""
    return commercial.customer_lifecycle(_sales(spark, tables_dir))


def customer_price_dispersion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of the customers' final prices per case, per month and material."""
    return commercial.customer_price_dispersion(_sales(spark, tables_dir))


def price_volume_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each gerencia's change in discounted sales, split into volume, price and mix."""
    return commercial.price_volume_mix(_sales(spark, tables_dir))


def product_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products bought together, against what chance would give."""
    return baskets.product_affinity(_sales(spark, tables_dir))


def volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume expected in the next three months, beside the actual volume where it is known."""
    return forecast.volume_forecast(_sales(spark, tables_dir))


def sku_master_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products by creation month: how many the SKU master classifies, and what the rest sold."""
    materials, skus = (read_named(spark, tables_dir, t) for t in (MATERIALS, SKUS))
    return commercial.sku_master_freshness(materials, skus, _sales(spark, tables_dir))


def territory_evolution_by_basis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth of each territory against the year before, under every territory basis."""
    return commercial.territory_evolution(_sales(spark, tables_dir), read_named(spark, tables_dir, CUSTOMERS))


# ---------------------------------------------------------------------------------------------
# Audits.


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs and distinct values of every fact column."""
    return audits.profile_table(_sales(spark, tables_dir))


def table_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact's column profile with estimated distinct counts."""
    return audits.profile_table_approx(_sales(spark, tables_dir))


def key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether document and position identify the fact's lines."""
    return audits.audit_key(_sales(spark, tables_dir), ["numero_documento_venta", "posicion_venta"])


def customer_snapshot_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, customers, repeated customers and exact copies per customer snapshot month."""
    return audits.customer_snapshot_audit(read_named(spark, tables_dir, CUSTOMERS))


def join_coverage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmatched and repeated lines of each master join over the default scope."""
    return audits.join_coverage(load_star(spark, tables_dir), DEFAULT_SCOPE)


def value_domain_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequencies of the fact's classification values, documented or not."""
    return audits.audit_value_domain(_sales(spark, tables_dir))


def net_revenue_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines breaking nr = gsi + excise + descuento per stored month."""
    return audits.audit_net_revenue(_sales(spark, tables_dir), 0.01)


def territory_disagreement_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines on which each other territory basis disagrees with the at-sale pair."""
    return audits.audit_territories(load_star(spark, tables_dir), ALL_TERRITORIES)


def freshness_audit(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Latest sale and load, judged on ``as_of``. Without it, the date of the latest load is taken, which
    shows whether loads bring new sales but not whether they have stopped."""
    sales = _sales(spark, tables_dir)
    return audits.audit_freshness(sales, as_of or audits.latest_load_date(sales), max_lag_days=1)


#: The date columns that show how current each source table is.
SOURCE_DATES = (
    (SALES, "fecha_venta"), (SALES, "fecha_carga"), (CUSTOMERS, "fecha_alta"), (MATERIALS, "fecha_creacion"), (SALES_EXTRACT, "fecha_carga"),
)


def source_freshness(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2027, 1, 11)) -> DataFrame:
    """Age of the newest data of each source table on ``as_of``, by each of its date columns."""
    tables = {name: read_named(spark, tables_dir, name) for name, _ in SOURCE_DATES}
    return audits.audit_date_columns(tables, SOURCE_DATES, as_of)


def measure_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extremes and quantiles of every amount column per stored month."""
    return audits.measure_distribution(_sales(spark, tables_dir))


def measure_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount columns that are sums or differences of others."""
    return amount_rules.measure_rules(_sales(spark, tables_dir))


def label_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels that reports miss, with the documented label that each most likely means."""
    return labels.suggest_labels(_sales(spark, tables_dir))


def near_key_search(spark: SparkSession, tables_dir: str, table: str = SALES) -> DataFrame:
    """The smallest column sets that identify 99 % of a table's different rows."""
    return near_keys.near_keys(read_named(spark, tables_dir, table))


def month_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored month keys against the sale date and anomes."""
    return audits.audit_month_keys(_sales(spark, tables_dir))


def week_number_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ISO week and weekday against the sale date, per stored month."""
    return audits.audit_week_numbers(_sales(spark, tables_dir))


def exact_repeat_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows that occur more than once with every column equal."""
    return audits.exact_repeat_lines(_sales(spark, tables_dir))


def product_master_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand, pack and category disagreements between the two product masters."""
    return audits.product_master_conflicts(read_named(spark, tables_dir, MATERIALS), read_named(spark, tables_dir, SKUS))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late loads per sale month."""
    return audits.late_arrival_profile(_sales(spark, tables_dir))


def movement_sign_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose signs or document type contradict their movement."""
    return audits.audit_movement_signs(_sales(spark, tables_dir))


def load_day_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each daily load brought."""
    return audits.load_day_summary(_sales(spark, tables_dir))


def orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact keys missing from each master."""
    return audits.orphan_keys(load_star(spark, tables_dir))


# ---------------------------------------------------------------------------------------------
# Customer master tables.


def _keyed_table(spark: SparkSession, df: DataFrame, job: str, key: str, buckets: int) -> DataFrame:
    """``df`` stored as a catalog table of its own for this run, bucketed by ``key``, and read back."""
    return sinks.write_keyed_table(df, f"{job}_{uuid.uuid4().hex}", run_folder(spark, job), [key], buckets)


def customer_current_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per customer, written keyed by cliente_id and read back."""
    df = customers.customer_current_snapshot(read_named(spark, tables_dir, CUSTOMERS))
    return _keyed_table(spark, df, "customer_current_snapshot", "cliente_id", buckets=64)


def customer_snapshot_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per snapshot month and customer, written partitioned by mes and read back."""
    df = customers.customer_snapshot_dedup(read_named(spark, tables_dir, CUSTOMERS))
    path = run_folder(spark, "customer_snapshot_dedup")
    sinks.write_partitioned(df, path, "mes")
    return sinks.read_table(spark, path, df.schema)


def customer_history_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Territory validity intervals, upserted into a history table and read back.

    The table starts from all snapshots but the latest. The latest then replaces the intervals of
    every customer it names, since a new month can extend or join the ones before.
    """
    snapshots = read_named(spark, tables_dir, CUSTOMERS)
    latest = snapshots.agg(F.max("mes")).scalar()
    path = run_folder(spark, "customer_history_intervals")
    before = customers.customer_history_intervals(snapshots.where(F.col("mes") < latest))
    sinks.upsert_by_key(spark, before, path, ["cliente_id"], exists=False)
    named = snapshots.where(F.col("mes") == latest).select("cliente_id").distinct()
    renewed = customers.customer_history_intervals(snapshots.join(named, "cliente_id", "left_semi").select(snapshots.columns))
    sinks.upsert_by_key(spark, renewed, path, ["cliente_id"])
    return sinks.read_upserted(spark, path, renewed.schema)


# ---------------------------------------------------------------------------------------------
# SKU upload.


def _upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sku_upload.read_sku_upload(spark, f"{tables_dir.rstrip('/')}/{SKU_UPLOAD}.parquet", format="parquet")


def sku_upload_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The valid upload rows as a typed SKU master, written as a table and read back."""
    df = sku_upload.load_sku_upload(_upload(spark, tables_dir))
    return _keyed_table(spark, df, "sku_upload_load", "sku", buckets=4)


def sku_upload_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload rows whose sku cannot be used, with the reason."""
    return sku_upload.sku_upload_rejects(_upload(spark, tables_dir))


def sku_upload_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The upload against the current SKU master, SKU by SKU."""
    typed = sku_upload.load_sku_upload(_upload(spark, tables_dir)).drop("numero_fila")
    return sku_upload.sku_upload_diff(typed, read_named(spark, tables_dir, SKUS))


def sku_reclassification_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoped volume and net revenue of SKUs the upload adds, drops or reclassifies."""
    typed = sku_upload.load_sku_upload(_upload(spark, tables_dir)).drop("numero_fila")
    diff = sku_upload.sku_upload_diff(typed, read_named(spark, tables_dir, SKUS))
    return reports.sku_reclassification_impact(diff, _sales(spark, tables_dir), DEFAULT_SCOPE)


# ---------------------------------------------------------------------------------------------
# Month layout and re-extract loads.


def month_range_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows of the stored months 202501 to 202612."""
    return scan_months(_sales(spark, tables_dir), "202501", "202612")


def fact_month_layout_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact rewritten as one folder per mes, read back."""
    path = run_folder(spark, "fact_month_layout_write")
    month_store.write_months(_sales(spark, tables_dir), path)
    return month_store.read_months(spark, path)


def sale_period_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines sold in the default period, read from the fact stored by month."""
    path = run_folder(spark, "sale_period_scan")
    month_store.write_months(_sales(spark, tables_dir), path)
    return month_store.read_period(spark, path, DEFAULT_SCOPE.start, DEFAULT_SCOPE.end)


def extract_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-extract rows failing validation, written to a quarantine table and read back."""
    extract = read_named(spark, tables_dir, SALES_EXTRACT)
    rejects = layout.extract_rejects(extract).select(
        "numero_documento_venta", "posicion_venta", "fecha_venta", "mes", "id_carga", "reason"
    )
    path = run_folder(spark, "extract_rejects")
    rejects.write.mode("overwrite").parquet(path)
    return sinks.read_table(spark, path, rejects.schema)


def extract_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months the re-extract would replace: current fact beside the extract."""
    return layout.extract_reconciliation(_sales(spark, tables_dir), read_named(spark, tables_dir, SALES_EXTRACT))


def extract_line_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document lines that the re-extract adds, removes or restates."""
    return layout.extract_line_changes(_sales(spark, tables_dir), read_named(spark, tables_dir, SALES_EXTRACT))


def _load_extract(spark: SparkSession, tables_dir: str, root: str) -> None:
    """Quarantine the re-extract's invalid rows and load the valid ones into the stored fact of ``root``."""
    extract = read_named(spark, tables_dir, SALES_EXTRACT)
    layout.extract_rejects(extract).write.parquet(f"{root}/quarantine/{uuid.uuid4().hex}")
    layout.replace_months(extract, f"{root}/{SALES}", _sales(spark, tables_dir).columns)


def fact_month_replace_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The fact stored by month after loading the re-extract, read back.

    Pass the ``root`` of an earlier run to load into the fact stored there, which writes only the
    re-extract's months. Without it, the fact is stored by month first.
    """
    if root is None:
        root = run_folder(spark, "fact_month_replace_load")
        month_store.write_months(_sales(spark, tables_dir), f"{root}/{SALES}")
    _load_extract(spark, tables_dir, root)
    return month_store.read_months(spark, f"{root}/{SALES}")


def monthly_totals_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer x material x month totals after the re-extract, of which only changed months are summed again."""
    root = run_folder(spark, "monthly_totals_refresh")
    lines, totals = f"{root}/{SALES}", f"{root}/totals"
    month_store.write_months(_sales(spark, tables_dir), lines)
    stored_totals.refresh_totals(spark, lines, totals, monthly.customer_material_month)
    _load_extract(spark, tables_dir, root)
    changed = stored_totals.refresh_totals(spark, lines, totals, monthly.customer_material_month)
    return month_store.read_months(spark, totals).withColumn("mes_cambiado", month_store.is_month(F.col("mes"), changed))
