"""Reference SQL (DuckDB dialect) for the cell-table jobs, used to test them.

Defaults match the jobs: family ``info``, column ``info:company``, key
the smallest one, keys from ``g`` up to ``q``, prefix ``k``,
prefixes ``l`` or ``y`` and pattern ``^*dan``.
"""

from __future__ import annotations

from sitepulse.plans.traffic_sql import VISITS_CTE

CURRENT_CTE = """
cur AS (SELECT rowkey, family, qualifier, arg_max(value, version) AS value, max(version) AS version
        FROM profile_cells GROUP BY rowkey, family, qualifier)"""

CELLS_CURRENT_VIEW_SQL = f"WITH {CURRENT_CTE} SELECT * FROM cur"
CELLS_SELECT_SQL = f"WITH {CURRENT_CTE} SELECT * FROM cur WHERE family = 'info' AND qualifier = 'company'"
CELLS_GET_SQL = f"WITH {CURRENT_CTE} SELECT * FROM cur WHERE rowkey = (SELECT min(rowkey) FROM profile_cells)"
CELLS_KEY_RANGE_SQL = f"WITH {CURRENT_CTE} SELECT * FROM cur WHERE rowkey >= 'g' AND rowkey < 'q'"
CELLS_KEY_PREFIX_SQL = f"WITH {CURRENT_CTE} SELECT * FROM cur WHERE starts_with(rowkey, 'k')"
CELLS_KEY_ANY_SQL = f"WITH {CURRENT_CTE} SELECT * FROM cur WHERE starts_with(rowkey, 'l') OR starts_with(rowkey, 'y')"
CELLS_KEY_REGEX_SQL = f"WITH {CURRENT_CTE} SELECT * FROM cur WHERE regexp_matches(rowkey, '^*dan')"

CELLS_TO_ROWS_SQL = f"""WITH {CURRENT_CTE}
SELECT rowkey,
  max(value) FILTER (WHERE family = 'info' AND qualifier = 'age') AS age,
  max(value) FILTER (WHERE family = 'info' AND qualifier = 'birthday') AS birthday,
  max(value) FILTER (WHERE family = 'info' AND qualifier = 'company') AS company,
  max(value) FILTER (WHERE family = 'address' AND qualifier = 'country') AS country,
  max(value) FILTER (WHERE family = 'address' AND qualifier = 'province') AS province,
  max(value) FILTER (WHERE family = 'address' AND qualifier = 'city') AS city
FROM cur GROUP BY rowkey"""

CELLS_UPSERT_REJECTS_SQL = """SELECT rowkey, family, qualifier, value, version,
  CASE WHEN family NOT IN ('info', 'address') THEN 'family' ELSE 'null_value' END AS reason
FROM profile_puts WHERE family NOT IN ('info', 'address') OR value IS NULL"""

CELLS_UPSERT_SQL = f"""WITH {CURRENT_CTE},
cand AS (
  SELECT rowkey, family, qualifier, value, version, 0 AS src FROM cur
  UNION ALL
  SELECT rowkey, family, qualifier, value, version, 1 AS src FROM profile_puts
  WHERE family IN ('info', 'address') AND value IS NOT NULL
)
SELECT rowkey, family, qualifier, arg_max(value, (version, src, value)) AS value, max(version) AS version
FROM cand GROUP BY rowkey, family, qualifier"""

_STORED = ["ip", "country", "province", "city", "format_time", "method", "url", "protocol", "status",
           "bytes_sent", "referer", "browser_name", "browser_version", "os_name", "os_version"]

ROWS_TO_CELLS_SQL = f"""WITH {VISITS_CTE},
day_rows AS (SELECT * FROM visits WHERE day = (SELECT d FROM d0))
""" + "\nUNION ALL\n".join(
    f"SELECT rowkey, 'o' AS family, '{c}' AS qualifier, CAST({c} AS VARCHAR) AS value FROM day_rows "
    f"WHERE {c} IS NOT NULL" for c in _STORED)

CELLS_SORTED_EXPORT_SQL = f"""WITH {VISITS_CTE},
day_rows AS (SELECT * FROM visits WHERE day = (SELECT d FROM d0)),
cells AS (""" + "\nUNION ALL\n".join(
    f"SELECT rowkey, 'o' AS family, '{c}' AS qualifier, CAST({c} AS VARCHAR) AS value FROM day_rows "
    f"WHERE {c} IS NOT NULL" for c in _STORED) + """)
SELECT row_number() OVER (ORDER BY rowkey, family, qualifier) - 1 AS seq, rowkey, family, qualifier, value FROM cells"""

CELLS_SQL = {
    "cells_current_view": CELLS_CURRENT_VIEW_SQL,
    "cells_select": CELLS_SELECT_SQL,
    "cells_get": CELLS_GET_SQL,
    "cells_key_range": CELLS_KEY_RANGE_SQL,
    "cells_key_prefix": CELLS_KEY_PREFIX_SQL,
    "cells_key_any": CELLS_KEY_ANY_SQL,
    "cells_key_regex": CELLS_KEY_REGEX_SQL,
    "cells_to_rows": CELLS_TO_ROWS_SQL,
    "cells_upsert": CELLS_UPSERT_SQL,
    "cells_upsert_rejects": CELLS_UPSERT_REJECTS_SQL,
    "rows_to_cells": ROWS_TO_CELLS_SQL,
    "cells_sorted_export": CELLS_SORTED_EXPORT_SQL,
}

# Every version at which a profile changes, with each cell's newest value by then.
PROFILE_HISTORY_SQL = """WITH
six AS (SELECT rowkey, version, qualifier AS q, value FROM profile_cells
        WHERE (family = 'info' AND qualifier IN ('age', 'birthday', 'company'))
           OR (family = 'address' AND qualifier IN ('country', 'province', 'city'))),
moments AS (SELECT DISTINCT rowkey, version FROM six),
states AS (
  SELECT a.rowkey, a.version,
         arg_max(value, s.version) FILTER (WHERE q = 'age') AS age,
         arg_max(value, s.version) FILTER (WHERE q = 'birthday') AS birthday,
         arg_max(value, s.version) FILTER (WHERE q = 'company') AS company,
         arg_max(value, s.version) FILTER (WHERE q = 'country') AS country,
         arg_max(value, s.version) FILTER (WHERE q = 'province') AS province,
         arg_max(value, s.version) FILTER (WHERE q = 'city') AS city
  FROM moments a JOIN six s ON s.rowkey = a.rowkey AND s.version <= a.version GROUP BY a.rowkey, a.version
),
compared AS (
  SELECT *, row(age, birthday, company, country, province, city) IS NOT DISTINCT FROM
            lag(row(age, birthday, company, country, province, city)) OVER (PARTITION BY rowkey ORDER BY version) AS same
  FROM states
)
SELECT rowkey, version AS valid_from, lead(version) OVER (PARTITION BY rowkey ORDER BY version) AS valid_to,
       age, birthday, company, country, province, city
FROM compared WHERE NOT same"""

CELLS_SQL["profile_history"] = PROFILE_HISTORY_SQL
