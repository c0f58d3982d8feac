"""All reference SQL statements by job name (DuckDB dialect, tables as views under their names)."""

from __future__ import annotations

from sitepulse.plans.cells_sql import CELLS_SQL
from sitepulse.plans.orders_sql import ORDERS_SQL
from sitepulse.plans.payments_sql import PAYMENTS_SQL
from sitepulse.plans.text_tables_sql import TEXT_TABLES_SQL
from sitepulse.plans.traffic_sql import TRAFFIC_SQL
from sitepulse.plans.visitors_sql import VISITORS_SQL


def reference_sql() -> dict[str, str]:
    return {**TRAFFIC_SQL, **PAYMENTS_SQL, **CELLS_SQL, **TEXT_TABLES_SQL, **ORDERS_SQL, **VISITORS_SQL}
