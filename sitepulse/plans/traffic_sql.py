"""Reference SQL (DuckDB dialect) for the access-log jobs, used to test them.

The statements read the raw tables ``access_lines`` and ``ip_ranges`` and
state each result directly: regular expressions for the line grammar, the
bitwise CRC-32 recurrence for the row key, a range join for the location and
``row_number`` for the collapse.  ``day`` parameters are the first day present.
"""

from __future__ import annotations

from sitepulse.functions.logtime import LOG_TIME_PATTERN, MONTH_NAMES
from sitepulse.sources.access_log import ACCESS_LOG_PATTERN


def crc32_sql(s: str) -> str:
    """CRC-32 (reflected polynomial 0xEDB88320) of the UTF-8 bytes of ``s``, bit by bit."""
    return f"""xor(list_reduce(
      list_prepend(4294967295::BIGINT,
        list_transform(regexp_extract_all(hex(encode({s})), '..'), lambda h: ('0x' || h)::BIGINT)),
      lambda acc, b: list_reduce([xor(acc, b), 0, 0, 0, 0, 0, 0, 0, 0],
        lambda r, z: xor(r >> 1, (r & 1) * 3988292384))),
    4294967295)"""


_MONTHS = "[" + ", ".join(f"'{m}'" for m in MONTH_NAMES) + "]"

# Every line with its captured fields, instant (UTC, naive) and validity flags.
LINES_CTE = f"""
raw AS (
  SELECT day, file, line,
         regexp_extract(line, '{ACCESS_LOG_PATTERN}',
           ['ip', 'time', 'method', 'url', 'protocol', 'status', 'bytes', 'referer', 'ua']) AS f
  FROM access_lines
),
fields AS (
  SELECT day, file, line, f.ip <> '' AS ok, f.ip AS ip, f.time AS time, f.method AS method, f.url AS url,
         f.protocol AS protocol, TRY_CAST(f.status AS INTEGER) AS status,
         CASE WHEN f.bytes <> '-' THEN TRY_CAST(f.bytes AS BIGINT) END AS bytes_sent,
         f.referer AS referer, f.ua AS ua,
         regexp_extract(f.time, '{LOG_TIME_PATTERN}', ['d', 'mo', 'y', 'h', 'mi', 's', 'sg', 'oh', 'om']) AS t
  FROM raw
),
timed AS (
  SELECT *,
    try_strptime(printf('%s-%02d-%s %s:%s:%s', t.y,
        CASE WHEN regexp_full_match(t.mo, '[0-9]{{2}}') THEN TRY_CAST(t.mo AS INTEGER)
             ELSE list_position({_MONTHS}, t.mo) END, t.d, t.h, t.mi, t.s), '%Y-%m-%d %H:%M:%S') AS local_ts,
    CASE WHEN t.sg = '-' THEN -1 ELSE 1 END
      * (TRY_CAST(t.oh AS INTEGER) * 60 + TRY_CAST(t.om AS INTEGER)) AS off_min
  FROM fields
),
lines AS (
  SELECT *, CASE WHEN t.y <> '' AND local_ts IS NOT NULL AND abs(off_min) <= 1080
                       AND TRY_CAST(t.om AS INTEGER) < 60
                 THEN local_ts - to_minutes(off_min) END AS utc_ts
  FROM timed
),
valid AS (
  SELECT *, day || '_' || CAST({crc32_sql("coalesce(referer,'null') || coalesce(url,'null') || coalesce(ip,'null') || coalesce(ua,'null')")} AS VARCHAR) AS rowkey
  FROM lines WHERE ok AND utc_ts IS NOT NULL
)"""

GEO_CTE = """
ipnum AS (
  SELECT ip, CASE WHEN regexp_full_match(ip, '([0-9]{1,3})\\.([0-9]{1,3})\\.([0-9]{1,3})\\.([0-9]{1,3})')
                   AND list_max(list_transform(string_split(ip, '.'), lambda x: x::BIGINT)) <= 255
              THEN list_reduce(list_transform(string_split(ip, '.'), lambda x: x::BIGINT), lambda a, b: a * 256 + b)
              END AS ip_num
  FROM (SELECT DISTINCT ip FROM fields WHERE ok)
),
geo AS (
  SELECT i.ip, i.ip_num, r.country, r.province, r.city
  FROM ipnum i LEFT JOIN ip_ranges r ON i.ip_num BETWEEN r.lo AND r.hi
)"""

UA_CTE = """
uas AS (
  SELECT ua,
    CASE WHEN ua = '' THEN NULL
         WHEN regexp_matches(ua, 'Edg/[0-9.]+') OR regexp_matches(ua, 'Edge/[0-9.]+') THEN 'Edge'
         WHEN regexp_matches(ua, 'MSIE [0-9.]+') OR (regexp_matches(ua, 'Trident/') AND regexp_matches(ua, 'rv:[0-9.]+')) THEN 'IE'
         WHEN regexp_matches(ua, 'Firefox/[0-9.]+') THEN 'Firefox'
         WHEN regexp_matches(ua, 'Chrome/[0-9.]+') THEN 'Chrome'
         WHEN regexp_matches(ua, 'Safari/') THEN 'Safari'
         ELSE 'unknown' END AS browser_name,
    CASE WHEN ua = '' THEN NULL
         WHEN regexp_matches(ua, 'Edg/[0-9.]+') THEN regexp_extract(ua, 'Edg/([0-9.]+)', 1)
         WHEN regexp_matches(ua, 'Edge/[0-9.]+') THEN regexp_extract(ua, 'Edge/([0-9.]+)', 1)
         WHEN regexp_matches(ua, 'MSIE [0-9.]+') THEN regexp_extract(ua, 'MSIE ([0-9.]+)', 1)
         WHEN regexp_matches(ua, 'Trident/') AND regexp_matches(ua, 'rv:[0-9.]+') THEN regexp_extract(ua, 'rv:([0-9.]+)', 1)
         WHEN regexp_matches(ua, 'Firefox/[0-9.]+') THEN regexp_extract(ua, 'Firefox/([0-9.]+)', 1)
         WHEN regexp_matches(ua, 'Chrome/[0-9.]+') THEN regexp_extract(ua, 'Chrome/([0-9.]+)', 1)
         WHEN regexp_matches(ua, 'Safari/') AND regexp_matches(ua, 'Version/[0-9.]+') THEN regexp_extract(ua, 'Version/([0-9.]+)', 1)
         END AS browser_version,
    CASE WHEN ua = '' THEN NULL
         WHEN regexp_matches(ua, 'Windows NT [0-9.]+') THEN 'Windows'
         WHEN regexp_matches(ua, 'Android [0-9.]+') THEN 'Android'
         WHEN regexp_matches(ua, '(iPhone OS|CPU OS) [0-9]+_') THEN 'iOS'
         WHEN regexp_matches(ua, 'Mac OS X') THEN 'macOS'
         WHEN regexp_matches(ua, 'Linux') THEN 'Linux'
         ELSE 'unknown' END AS os_name,
    CASE WHEN ua = '' THEN NULL
         WHEN regexp_matches(ua, 'Windows NT [0-9.]+') THEN
           CASE regexp_extract(ua, 'Windows NT ([0-9.]+)', 1)
             WHEN '5.1' THEN 'Windows XP' WHEN '6.1' THEN 'Windows 7' WHEN '6.3' THEN 'Windows 8.1'
             WHEN '10.0' THEN 'Windows 10' ELSE 'Windows' END
         WHEN regexp_matches(ua, 'Android [0-9.]+') THEN 'Android ' || regexp_extract(ua, 'Android ([0-9.]+)', 1)
         WHEN regexp_matches(ua, '(iPhone OS|CPU OS) [0-9]+_') THEN 'iOS ' || regexp_extract(ua, '(iPhone OS|CPU OS) ([0-9]+)_', 2)
         WHEN regexp_matches(ua, 'Mac OS X') THEN 'Mac OS X'
         WHEN regexp_matches(ua, 'Linux') THEN 'Linux'
         ELSE 'unknown' END AS os_version
  FROM (SELECT DISTINCT ua FROM fields WHERE ok)
)"""

# Winners of the collapse, with every stored column: the stored visit table of all days.
VISITS_CTE = f"""{LINES_CTE},{GEO_CTE},{UA_CTE},
won AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY day, rowkey ORDER BY utc_ts DESC, line DESC) AS rn FROM valid)
  WHERE rn = 1
),
visits AS (
  SELECT w.day, w.rowkey, w.ip, g.country, g.province, g.city, strftime(w.utc_ts, '%Y%m%d%H%M') AS format_time,
         w.method, w.url, w.protocol, w.status, w.bytes_sent, w.referer,
         u.browser_name, u.browser_version, u.os_name, u.os_version
  FROM won w LEFT JOIN geo g ON w.ip = g.ip LEFT JOIN uas u ON w.ua = u.ua
),
d0 AS (SELECT min(day) AS d FROM access_lines)"""

ACCESS_LOG_SCAN_SQL = f"""WITH {LINES_CTE}
SELECT day, file, ip, time, method, url, protocol, status, bytes_sent, referer, ua, line FROM fields WHERE ok"""

ACCESS_LOG_REJECTS_SQL = f"""WITH {LINES_CTE}
SELECT day, file, line, CASE WHEN NOT ok THEN 'grammar' ELSE 'time' END AS reason
FROM lines WHERE NOT ok OR utc_ts IS NULL"""

LOG_TIME_NORMALIZE_SQL = f"""WITH {LINES_CTE}
SELECT DISTINCT time AS time_text, strftime(utc_ts, '%Y%m%d%H%M') AS format_time FROM lines WHERE ok"""

LOG_ROWKEY_SQL = f"""WITH {LINES_CTE}
SELECT DISTINCT day, referer, url, ip, ua,
  day || '_' || CAST({crc32_sql("referer || url || ip || ua")} AS VARCHAR) AS rowkey
FROM fields WHERE ok"""

LATEST_PER_ROWKEY_SQL = f"""WITH {LINES_CTE}
SELECT day, rowkey, arg_max(line, (utc_ts, line)) AS line, count(*) AS n_lines FROM valid GROUP BY day, rowkey"""

GEO_ENRICH_SQL = f"""WITH {LINES_CTE},{GEO_CTE}
SELECT ip, ip_num, country, province, city FROM geo"""

USER_AGENT_ENRICH_SQL = f"""WITH {LINES_CTE},{UA_CTE}
SELECT ua, browser_name, browser_version, os_name, os_version FROM uas"""

LOG_PROJECT_SQL = f"""WITH {VISITS_CTE}
SELECT v.ip, g.country, g.province, g.city, strftime(v.utc_ts, '%Y%m%d%H%M') AS format_time, v.method, v.url,
       v.protocol, v.status, v.bytes_sent, v.referer, u.browser_name, u.browser_version, u.os_name, u.os_version
FROM valid v LEFT JOIN geo g ON v.ip = g.ip LEFT JOIN uas u ON v.ua = u.ua
WHERE v.day = (SELECT d FROM d0)"""

_VISIT_COLS = ("day, rowkey, ip, country, province, city, format_time, method, url, protocol, status, bytes_sent, "
               "referer, browser_name, browser_version, os_name, os_version")

ACCESS_LOG_BACKFILL_SQL = f"""WITH {VISITS_CTE}
SELECT {_VISIT_COLS} FROM visits"""

ACCESS_LOG_DAILY_ETL_SQL = f"""WITH {VISITS_CTE}
SELECT {_VISIT_COLS} FROM visits WHERE day = (SELECT d FROM d0)"""

DAY_TABLE_SCAN_SQL = f"""WITH {VISITS_CTE}
SELECT rowkey, country, province, browser_name FROM visits WHERE day = (SELECT d FROM d0)"""

VISITS_BY_REGION_SQL = f"""WITH {VISITS_CTE}
SELECT country, province, count(*) AS cnt FROM visits WHERE day = (SELECT d FROM d0) GROUP BY ALL"""

TOP_REGIONS_SQL = f"""WITH {VISITS_CTE}
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, country ASC NULLS LAST, province ASC NULLS LAST) AS INTEGER) AS rank,
       country, province, cnt
FROM (SELECT country, province, count(*) AS cnt FROM visits WHERE day = (SELECT d FROM d0) GROUP BY ALL)
ORDER BY rank LIMIT 10"""

VISITS_BY_BROWSER_SQL = f"""WITH {VISITS_CTE}
SELECT browser_name, count(*) AS cnt FROM visits WHERE day = (SELECT d FROM d0) GROUP BY ALL"""

BROWSER_RANKING_SQL = f"""WITH {VISITS_CTE}
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, browser_name ASC NULLS LAST) AS INTEGER) AS rank, browser_name, cnt
FROM (SELECT browser_name, count(*) AS cnt FROM visits WHERE day = (SELECT d FROM d0) GROUP BY ALL)"""

REPORT_REPLACE_DAY_SQL = f"""WITH {VISITS_CTE}
SELECT day, coalesce(browser_name, 'unknown') AS browser, count(*) AS cnt
FROM visits WHERE day = (SELECT d FROM d0) GROUP BY ALL"""

TRAFFIC_REPORT_DAILY_SQL = f"""WITH {VISITS_CTE},
day_rows AS (SELECT * FROM visits WHERE day = (SELECT d FROM d0)),
regions AS (
  SELECT 'region' AS report,
         CAST(row_number() OVER (ORDER BY cnt DESC, country ASC NULLS LAST, province ASC NULLS LAST) AS INTEGER) AS rank,
         country, province, NULL::VARCHAR AS browser_name, cnt
  FROM (SELECT country, province, count(*) AS cnt FROM day_rows GROUP BY ALL)
),
browsers AS (
  SELECT 'browser' AS report,
         CAST(row_number() OVER (ORDER BY cnt DESC, browser_name ASC NULLS LAST) AS INTEGER) AS rank,
         NULL::VARCHAR AS country, NULL::VARCHAR AS province, browser_name, cnt
  FROM (SELECT browser_name, count(*) AS cnt FROM day_rows GROUP BY ALL)
)
SELECT * FROM regions WHERE rank <= 10 UNION ALL SELECT * FROM browsers"""

REQUEST_COUNTS_BY_REGION_SQL = f"""WITH {VISITS_CTE}
SELECT v.day, g.country, g.province, count(*) AS requests
FROM valid v LEFT JOIN geo g ON v.ip = g.ip GROUP BY ALL"""

VISITS_BY_REGION_CITY_SQL = f"""WITH {VISITS_CTE}
SELECT day, country, province, city, count(*) AS cnt FROM visits GROUP BY ALL"""

VISITS_BY_OS_SQL = f"""WITH {VISITS_CTE}
SELECT day, os_name, os_version, count(*) AS cnt FROM visits GROUP BY ALL"""

VISITS_BY_REGION_BROWSER_SQL = f"""WITH {VISITS_CTE}
SELECT day, country, province, browser_name, count(*) AS cnt FROM visits GROUP BY ALL"""

HOURLY_VISITS_SQL = f"""WITH {VISITS_CTE}
SELECT day, substr(format_time, 9, 2) AS hour, count(*) AS cnt FROM visits GROUP BY ALL"""

TOP_URLS_DAILY_SQL = f"""WITH {VISITS_CTE}
SELECT day, rank, url, cnt FROM (
  SELECT day, url, cnt, CAST(row_number() OVER (PARTITION BY day ORDER BY cnt DESC, url ASC) AS INTEGER) AS rank
  FROM (SELECT day, url, count(*) AS cnt FROM visits GROUP BY ALL)) WHERE rank <= 10"""

TOP_REGIONS_PER_DAY_SQL = f"""WITH {VISITS_CTE}
SELECT day, rank, country, province, cnt FROM (
  SELECT day, country, province, cnt,
         CAST(row_number() OVER (PARTITION BY day ORDER BY cnt DESC, country ASC NULLS LAST,
                                 province ASC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT day, country, province, count(*) AS cnt FROM visits GROUP BY ALL)) WHERE rank <= 10"""

STATUS_BY_DAY_SQL = f"""WITH {VISITS_CTE},
req AS (SELECT day, status, count(*) AS requests FROM valid GROUP BY ALL),
vis AS (SELECT day, status, count(*) AS visits FROM visits GROUP BY ALL)
SELECT r.day, r.status, r.requests, coalesce(v.visits, 0) AS visits
FROM req r LEFT JOIN vis v ON r.day = v.day AND r.status = v.status"""

DAILY_TRAFFIC_SUMMARY_SQL = f"""WITH {VISITS_CTE},
per_line AS (
  SELECT day, count(*) AS lines, count(*) FILTER (WHERE NOT ok OR utc_ts IS NULL) AS rejects,
         count(DISTINCT ip) FILTER (WHERE ok AND utc_ts IS NOT NULL) AS distinct_ips
  FROM lines GROUP BY day
),
per_visit AS (SELECT day, count(*) AS visits, count(*) FILTER (WHERE country IS NULL) AS unlocated
              FROM visits GROUP BY day)
SELECT p.day, p.lines, p.rejects, p.lines - p.rejects AS requests, coalesce(v.visits, 0) AS visits,
       p.distinct_ips, coalesce(v.unlocated, 0) AS unlocated
FROM per_line p LEFT JOIN per_visit v ON p.day = v.day"""

ROWKEY_COLLISION_AUDIT_SQL = f"""WITH {LINES_CTE}
SELECT day, rowkey, count(DISTINCT referer || url || ip || ua) AS variants, count(*) AS lines
FROM valid GROUP BY day, rowkey HAVING count(DISTINCT referer || url || ip || ua) > 1"""

LATE_LINES_REPORT_SQL = f"""WITH {LINES_CTE}
SELECT day, strftime(local_ts, '%Y%m%d') AS line_day, count(*) AS cnt
FROM valid WHERE strftime(local_ts, '%Y%m%d') <> day GROUP BY ALL"""

TOP_REGIONS_FROM_RAW_SQL = TOP_REGIONS_SQL

TRAFFIC_SQL = {
    "access_log_scan": ACCESS_LOG_SCAN_SQL,
    "access_log_rejects": ACCESS_LOG_REJECTS_SQL,
    "log_time_normalize": LOG_TIME_NORMALIZE_SQL,
    "log_rowkey": LOG_ROWKEY_SQL,
    "latest_per_rowkey": LATEST_PER_ROWKEY_SQL,
    "geo_enrich": GEO_ENRICH_SQL,
    "user_agent_enrich": USER_AGENT_ENRICH_SQL,
    "log_project": LOG_PROJECT_SQL,
    "access_log_daily_etl": ACCESS_LOG_DAILY_ETL_SQL,
    "access_log_backfill": ACCESS_LOG_BACKFILL_SQL,
    "day_table_write": ACCESS_LOG_DAILY_ETL_SQL,
    "day_table_replace": ACCESS_LOG_BACKFILL_SQL,
    "day_table_scan": DAY_TABLE_SCAN_SQL,
    "visits_by_region": VISITS_BY_REGION_SQL,
    "top_regions": TOP_REGIONS_SQL,
    "visits_by_browser": VISITS_BY_BROWSER_SQL,
    "visits_by_browser_sql": BROWSER_RANKING_SQL,
    "browser_ranking": BROWSER_RANKING_SQL,
    "report_replace_day": REPORT_REPLACE_DAY_SQL,
    "top_regions_from_raw": TOP_REGIONS_FROM_RAW_SQL,
    "traffic_report_daily": TRAFFIC_REPORT_DAILY_SQL,
    "request_counts_by_region": REQUEST_COUNTS_BY_REGION_SQL,
    "visits_by_region_city": VISITS_BY_REGION_CITY_SQL,
    "visits_by_os": VISITS_BY_OS_SQL,
    "visits_by_region_browser": VISITS_BY_REGION_BROWSER_SQL,
    "daily_traffic_summary": DAILY_TRAFFIC_SUMMARY_SQL,
    "hourly_visits": HOURLY_VISITS_SQL,
    "top_urls_daily": TOP_URLS_DAILY_SQL,
    "status_by_day": STATUS_BY_DAY_SQL,
    "rowkey_collision_audit": ROWKEY_COLLISION_AUDIT_SQL,
    "late_lines_report": LATE_LINES_REPORT_SQL,
    "top_regions_per_day": TOP_REGIONS_PER_DAY_SQL,
}

REFERER_HOSTS_DAILY_SQL = f"""WITH {VISITS_CTE},
h AS (SELECT day, lower(regexp_extract(referer, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:@]+)', 1)) AS host FROM visits)
SELECT day, CASE WHEN host <> '' THEN host END AS referer_host, count(*) AS visits FROM h GROUP BY ALL"""

TOP_CLIENTS_DAILY_SQL = f"""WITH {LINES_CTE},
per_ip AS (SELECT day, ip, count(*) AS requests FROM valid GROUP BY ALL),
tot AS (SELECT day, sum(requests) AS t FROM per_ip GROUP BY day),
r AS (SELECT p.day, CAST(row_number() OVER (PARTITION BY p.day ORDER BY requests DESC, ip ASC) AS INTEGER) AS rank,
             ip, requests, round(requests / t, 6) AS share FROM per_ip p JOIN tot USING (day))
SELECT * FROM r WHERE rank <= 5"""

TRAFFIC_SQL["referer_hosts_daily"] = REFERER_HOSTS_DAILY_SQL
TRAFFIC_SQL["top_clients_daily"] = TOP_CLIENTS_DAILY_SQL
