"""Volume expected in the next three months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.columns import SUM_TYPE
from salescope.operators.filters import filter_categories, filter_commercial, filter_territory
from salescope.plans.scope import CATEGORIES, DEFAULT_TERRITORY

HORIZON = 3
HISTORY = 24


def volume_forecast(sales: DataFrame, first_month: str = "202610", territory: str = DEFAULT_TERRITORY) -> DataFrame:
    """Hectolitres expected per gerencia and category in ``first_month`` and the two months after it.

    A forecast is the pair's mean month over the last two years, moved by half of the season that
    all pairs show together. One pair has too few lines a month for a season of its own, and half
    of the common one errs less than all or none of it. With less than two years of history, it is
    the mean of the months there are. Later lines only fill the actual volume beside it.
    """
    start = int(first_month[:4]) * 12 + int(first_month[4:]) - 1
    month = F.year("fecha_venta") * 12 + F.month("fecha_venta") - 1
    lines = filter_commercial(filter_categories(filter_territory(sales, territory), CATEGORIES))

    def volume(*months: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_month").isin(*months), F.col("hl"))), F.lit(0)).cast(SUM_TYPE)

    steps = range(HORIZON)
    pairs = (
        lines.select("gerencia", "estratificacion", "hl", month.alias("_month"))
        .groupBy("gerencia", "estratificacion")
        .agg(
            F.min("_month").alias("_first"),
            volume(*range(start - HISTORY, start)).alias("_recent"),
            *[volume(start + k).alias(f"_real{k}") for k in steps],
            *[volume(start + k - 12).alias(f"_before{k}") for k in steps],
            *[volume(start + k - 12, start + k - 24).alias(f"_season{k}") for k in steps],
        )
        .where(F.col("_first") < start)
    )
    months = pairs.agg(F.least(F.lit(HISTORY), start - F.min("_first"))).scalar()

    def season(k: int) -> Column:
        """Volume of a calendar month over that of a mean month, all pairs together."""
        recent = F.sum("_recent").cast("double")
        known = (F.min("_first") <= start - HISTORY) & (recent > 0)
        return pairs.agg(F.when(known, 12 * F.sum(f"_season{k}").cast("double") / recent).otherwise(1.0)).scalar()

    rows = [
        F.struct(
            F.lit(f"{(start + k) // 12:04d}{(start + k) % 12 + 1:02d}").alias("mes"),
            (F.col("_recent").cast("double") / months * (1 + season(k)) / 2).alias("HL_previsto"),
            F.col(f"_real{k}").alias("HL_real"),
            F.col(f"_before{k}").alias("HL_anterior"),
        )
        for k in steps
    ]
    return pairs.select("gerencia", "estratificacion", F.inline(F.array(*rows)))
