"""Reference SQL (DuckDB dialect) for the jobs on orders, used to test them."""

from __future__ import annotations

from sitepulse.plans.payments_sql import DECODED_CTE, PAYMENT_DECODE_REJECTS_SQL
from sitepulse.plans.traffic_sql import VISITS_CTE

# One row per order, and the rows with a user and a real time on the order's own clock.
ORDERS_CTE = f"""{DECODED_CTE},
ranked AS (
  SELECT *, coalesce(orderid, topic || '/' || "partition" || '/' || "offset") AS one, orderid IS NULL AS alone FROM acc
),
ledger AS (
  SELECT topic, "partition", "offset", orderid, time, userid, courseid, paid, fee,
         count(*) OVER (PARTITION BY one, alone) AS messages
  FROM ranked
  QUALIFY row_number() OVER (PARTITION BY one, alone
                             ORDER BY time DESC, "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC) = 1
),
dated AS (
  SELECT *, try_strptime(time, '%Y%m%d%H%M%S') AS clock FROM ledger
  WHERE userid IS NOT NULL AND try_strptime(time, '%Y%m%d%H%M%S') IS NOT NULL
)"""

ORDER_LEDGER_SQL = f"WITH {ORDERS_CTE} SELECT * FROM ledger"

COURSE_ALSO_BOUGHT_SQL = f"""WITH {DECODED_CTE},
bought AS (SELECT DISTINCT userid, courseid FROM acc WHERE paid AND userid IS NOT NULL AND courseid IS NOT NULL),
pairs AS (SELECT a.courseid, b.courseid AS other_courseid, count(*) AS buyers
          FROM bought a JOIN bought b ON a.userid = b.userid AND a.courseid <> b.courseid GROUP BY ALL)
SELECT courseid, CAST(row_number() OVER w AS INTEGER) AS rank, other_courseid, buyers FROM pairs
WINDOW w AS (PARTITION BY courseid ORDER BY buyers DESC, other_courseid)
QUALIFY row_number() OVER w <= 10"""

# Every user against every course: only for small tables.
COURSE_SUGGESTIONS_SQL = f"""WITH {DECODED_CTE},
bought AS (SELECT DISTINCT userid, courseid FROM acc WHERE paid AND userid IS NOT NULL AND courseid IS NOT NULL),
sold AS (SELECT courseid, count(*) AS n, count(*) / (SELECT count(*) FROM bought) AS share FROM bought GROUP BY courseid),
links AS (SELECT a.courseid, b.courseid AS other, count(*) AS buyers
          FROM bought a JOIN bought b ON a.userid = b.userid AND a.courseid <> b.courseid GROUP BY a.courseid, b.courseid
          QUALIFY row_number() OVER (PARTITION BY a.courseid ORDER BY count(*) DESC, b.courseid) <= 50),
scored AS (SELECT b.userid, c.courseid, round(avg((coalesce(l.buyers, 0) + 50 * c.share) / (s.n + 50)), 9) AS score
           FROM bought b JOIN sold s ON s.courseid = b.courseid CROSS JOIN sold c
           LEFT JOIN links l ON l.courseid = b.courseid AND l.other = c.courseid GROUP BY ALL)
SELECT userid, CAST(row_number() OVER w AS INTEGER) AS rank, courseid, score FROM scored ANTI JOIN bought USING (userid, courseid)
WINDOW w AS (PARTITION BY userid ORDER BY score DESC, courseid)
QUALIFY row_number() OVER w <= 5"""

COURSE_CONVERSION_DAILY_SQL = f"""WITH {VISITS_CTE}, {ORDERS_CTE},
pages AS (SELECT day, regexp_extract(string_split(url, '?')[1], '^/course/([0-9]+)$', 1) AS courseid FROM visits),
seen AS (SELECT day, courseid, count(*) AS visits FROM pages WHERE courseid <> '' GROUP BY ALL),
sold AS (SELECT substr(time, 1, 8) AS day, courseid, count(*) AS orders, count(*) FILTER (WHERE paid) AS paid_orders,
                CAST(sum(fee) AS BIGINT) AS paid_fee FROM ledger GROUP BY ALL)
SELECT coalesce(s.day, o.day) AS day, coalesce(s.courseid, o.courseid) AS courseid, coalesce(visits, 0) AS visits,
       coalesce(orders, 0) AS orders, coalesce(paid_orders, 0) AS paid_orders, coalesce(paid_fee, 0) AS paid_fee
FROM seen s FULL JOIN sold o ON s.day = o.day AND s.courseid = o.courseid"""

BUYER_RETENTION_WEEKLY_SQL = f"""WITH {ORDERS_CTE},
weeks AS (SELECT userid, CAST(date_trunc('week', clock) AS DATE) AS week, fee FROM dated WHERE paid),
firsts AS (SELECT userid, min(week) AS cohort_week FROM weeks GROUP BY userid)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_no, count(DISTINCT userid) AS buyers,
       CAST(sum(fee) AS BIGINT) AS paid_fee
FROM weeks JOIN firsts USING (userid) GROUP BY ALL"""

UNPAID_ORDER_FOLLOWUP_SQL = f"""WITH {ORDERS_CTE},
o AS (SELECT * FROM dated WHERE courseid IS NOT NULL)
SELECT u.topic, u."partition", u."offset", u.orderid, u.userid, u.courseid, u.time,
       coalesce(bool_or(p.time < u.time), false) AS paid_before, min(p.time) FILTER (WHERE p.time >= u.time) AS paid_time,
       CAST(epoch(min(p.clock) FILTER (WHERE p.time >= u.time)) - epoch(u.clock) AS BIGINT) AS wait_seconds
FROM o u LEFT JOIN o p ON p.paid AND p.userid = u.userid AND p.courseid = u.courseid
WHERE NOT u.paid GROUP BY u.topic, u."partition", u."offset", u.orderid, u.userid, u.courseid, u.time, u.clock"""

ORDERS_SQL = {
    "order_ledger": ORDER_LEDGER_SQL,
    "course_also_bought": COURSE_ALSO_BOUGHT_SQL,
    "course_suggestions": COURSE_SUGGESTIONS_SQL,
    "course_conversion_daily": COURSE_CONVERSION_DAILY_SQL,
    "buyer_retention_weekly": BUYER_RETENTION_WEEKLY_SQL,
    "unpaid_order_followup": UNPAID_ORDER_FOLLOWUP_SQL,
}
