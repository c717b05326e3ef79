"""What a report covers (``Scope``) and the four tables it reads (``Star``)."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

# The period, territory and beverage categories of the monthly brand/pack report.
DEFAULT_START = dt.date(2025, 1, 1)
DEFAULT_END = dt.date(2026, 12, 31)
DEFAULT_TERRITORY = "PE Dir Centro Orient"
CATEGORIES = ("Cervezas", "Licores", "Ready To Drink", "Gaseosas", "Agua", "Maltas")

# Movement types (agrupador) as the business writes them; matching is exact.
SALE = "Venta"
CREDIT_NOTE = "Nota De Crédito"
MOVEMENT_POLICIES = {
    "all": None,
    "sales": (SALE,),
    "net": (SALE, CREDIT_NOTE),
}

KPI_MODES = ("official", "excluded", "all")


@dataclass(frozen=True)
class Scope:
    """The slice of the sales fact a report reads.

    ``start`` and ``end`` bound ``fecha_venta`` inclusively (whole days). ``territory`` is the
    at-sale ``direccion`` (``None`` keeps every territory), ``categories`` the ``estratificacion``
    values kept (``None`` keeps all, NULL included). ``kpi`` is ``"official"`` (flag = 1),
    ``"excluded"`` (everything else, NULL included) or ``"all"``. ``movements`` is a key of
    ``MOVEMENT_POLICIES``.
    """

    start: dt.date = DEFAULT_START
    end: dt.date = DEFAULT_END
    territory: str | None = DEFAULT_TERRITORY
    categories: tuple[str, ...] | None = CATEGORIES
    kpi: str = "official"
    movements: str = "all"

    def __post_init__(self) -> None:
        if self.start is None or self.end is None:
            raise ValueError("a scope needs a period: start and end are required")
        if self.end < self.start:
            raise ValueError("the period ends before it starts")
        if self.kpi not in KPI_MODES:
            raise ValueError(f"kpi must be one of {KPI_MODES}")
        if self.movements not in MOVEMENT_POLICIES:
            raise ValueError(f"movements must be one of {tuple(MOVEMENT_POLICIES)}")
        if self.categories is not None:
            object.__setattr__(self, "categories", tuple(self.categories))

    def with_(self, **changes) -> Scope:
        return replace(self, **changes)


DEFAULT_SCOPE = Scope()
# The same scope over every territory, for reports that compare territories.
ALL_TERRITORIES = Scope(territory=None)


@dataclass(frozen=True)
class Star:
    """The sales fact and its three masters."""

    sales: DataFrame
    customers: DataFrame
    materials: DataFrame
    skus: DataFrame
