"""Reference SQL (DuckDB dialect) for the jobs on visitors, used to test them."""

from __future__ import annotations

from sitepulse.plans.traffic_sql import LINES_CTE


def sessions_cte(requests: str) -> str:
    """Sessions of the rows of ``requests`` (``ip``, ``ua``, ``utc_ts``, ``url``)."""
    return f"""
marked AS (
  SELECT *, CASE WHEN utc_ts - lag(utc_ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh FROM {requests}
  WINDOW w AS (PARTITION BY ip, ua ORDER BY utc_ts)
),
numbered AS (
  SELECT *, sum(fresh) OVER (PARTITION BY ip, ua ORDER BY utc_ts ROWS UNBOUNDED PRECEDING) AS n FROM marked
),
sessions AS (
  SELECT ip, ua, min(utc_ts) AS started, max(utc_ts) AS ended, count(*) AS requests,
         min(struct_pack(a := utc_ts, b := url)).b AS entry_url, max(struct_pack(a := utc_ts, b := url)).b AS exit_url
  FROM numbered GROUP BY ip, ua, n
)"""


VISIT_SESSIONS_SQL = f"WITH {LINES_CTE}, {sessions_cte('valid')} SELECT * FROM sessions"

STREAM_VISIT_SESSIONS_SQL = f"""WITH {LINES_CTE},
near AS (SELECT * FROM valid WHERE regexp_full_match(day, '[0-9]{{8}}')
         AND abs(date_diff('day', CAST(try_strptime(day, '%Y%m%d') AS DATE), CAST(utc_ts AS DATE))) <= 1),
{sessions_cte('near')} SELECT * FROM sessions"""

CLIENT_PEAK_RATES_SQL = f"""WITH {LINES_CTE},
counted AS (SELECT ip, utc_ts, count(*) OVER (PARTITION BY ip ORDER BY utc_ts
              RANGE BETWEEN CURRENT ROW AND INTERVAL '599.999999' SECOND FOLLOWING) AS n FROM valid)
SELECT ip, count(*) AS requests, max(n) AS peak_requests, arg_min(utc_ts, struct_pack(a := -n, b := utc_ts)) AS peak_start
FROM counted GROUP BY ip"""

VISITORS_SQL = {
    "visit_sessions": VISIT_SESSIONS_SQL,
    "stream_visit_sessions": STREAM_VISIT_SESSIONS_SQL,
    "client_peak_rates": CLIENT_PEAK_RATES_SQL,
}
