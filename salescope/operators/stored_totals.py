"""Totals per month that are kept up to date by summing only the months that changed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.sources.month_store import MONTH, is_month, read_months, stored_months, write_months


def months_to_sum(spark: SparkSession, lines_path: str, totals_path: str) -> DataFrame:
    """(mes, huella) of the stored months whose lines differ from those that the totals were summed from."""
    lines = stored_months(spark, lines_path).select(MONTH, "huella")
    summed = stored_months(spark, totals_path).select(F.col(MONTH).alias("_m"), "origen")
    same = F.col(MONTH).eqNullSafe(F.col("_m")) & F.col("huella").eqNullSafe(F.col("origen"))
    return lines.join(summed, same, "left_anti")


def refresh_totals(
    spark: SparkSession, lines_path: str, totals_path: str, total: Callable[[DataFrame], DataFrame]
) -> list[str | None]:
    """Bring the totals at ``totals_path`` up to date with the lines at ``lines_path``; returns the months summed.

    ``total`` turns lines into totals that keep ``mes``. Both tables are stored by month. Each month of
    the totals remembers the fingerprint of its lines, so a month that was loaded again with the same
    lines is not summed, and a refresh that failed is simply run again. Without stored totals, all
    months are summed.
    """
    changed = months_to_sum(spark, lines_path, totals_path).collect()
    months = [row[MONTH] for row in changed]
    if months:
        lines = read_months(spark, lines_path).where(is_month(F.col(MONTH), months))
        write_months(total(lines), totals_path, sources=spark.createDataFrame(changed, "mes string, huella decimal(38,0)"))
    return months
