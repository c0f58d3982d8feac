"""Reference SQL (DuckDB dialect) for the payment jobs, used to test them.

The statements decode ``payment_msgs.value`` with DuckDB's JSON functions and
state the acceptance rules, measures and rankings directly.  Streaming jobs
have the same final result as their batch statement.
"""

from __future__ import annotations

# Every message with its decoded fields and the first failed check (reason, null when accepted).
DECODED_CTE = """
j AS (
  SELECT topic, "partition", "offset", key, value, "timestamp",
         coalesce(json_valid(value), false) AND CASE WHEN coalesce(json_valid(value), false)
                                               THEN json_type(value) = 'OBJECT' ELSE false END AS is_obj
  FROM payment_msgs
),
f AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(value, '$.time') END AS time_type,
    CASE WHEN is_obj THEN json_extract_string(value, '$.time') END AS time,
    CASE WHEN is_obj THEN json_extract_string(value, '$.userid') END AS userid,
    CASE WHEN is_obj THEN json_extract_string(value, '$.courseid') END AS courseid,
    CASE WHEN is_obj THEN json_extract_string(value, '$.orderid') END AS orderid,
    CASE WHEN is_obj THEN json_extract_string(value, '$.flag') END AS flag,
    CASE WHEN is_obj THEN json_type(value, '$.fee') END AS fee_type,
    CASE WHEN is_obj THEN json_extract_string(value, '$.fee') END AS fee_text,
    CASE WHEN is_obj THEN json_type(value, '$.flag') END AS flag_type
  FROM j
),
g AS (
  SELECT *,
    coalesce(flag = '1', false) AS paid,
    CASE WHEN fee_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(fee_text AS BIGINT)
         WHEN fee_type = 'VARCHAR' AND regexp_full_match(fee_text, '[+-]?[0-9]+') THEN TRY_CAST(fee_text AS BIGINT)
    END AS fee_int
  FROM f
),
decoded AS (
  SELECT topic, "partition", "offset", key, value, "timestamp", time,
         substr(time, 1, 8) AS day, substr(time, 9, 2) AS hour, substr(time, 11, 2) AS minute,
         CASE WHEN userid IS NULL THEN NULL ELSE userid END AS userid, courseid, orderid, flag, paid,
         CASE WHEN paid THEN fee_int ELSE 0 END AS fee,
         CASE WHEN NOT is_obj THEN 'json'
              WHEN NOT coalesce(time_type = 'VARCHAR' AND regexp_full_match(time, '[0-9]{14}'), false) THEN 'time'
              WHEN paid AND fee_int IS NULL THEN 'fee' END AS reason
  FROM g
),
acc AS (SELECT * FROM decoded WHERE reason IS NULL)"""

PAYMENT_STREAM_SCAN_SQL = """SELECT topic, "partition", "offset", key, value, "timestamp" FROM payment_msgs"""

PAYMENT_DECODE_SQL = f"""WITH {DECODED_CTE}
SELECT topic, "partition", "offset", time, day, hour, minute, userid, courseid, orderid, paid, fee FROM acc"""

PAYMENT_DECODE_REJECTS_SQL = f"""WITH {DECODED_CTE}
SELECT topic, "partition", "offset", value, reason FROM decoded WHERE reason IS NOT NULL"""

PAYMENT_TIME_BUCKETS_SQL = f"""WITH {DECODED_CTE}
SELECT DISTINCT time, day, hour, minute FROM acc"""

PAID_ORDERS_DAILY_SQL = f"""WITH {DECODED_CTE}
SELECT day, count(*) FILTER (WHERE paid) AS paid_orders FROM acc GROUP BY day"""

PAID_FEE_DAILY_SQL = f"""WITH {DECODED_CTE}
SELECT day, CAST(sum(fee) AS BIGINT) AS paid_fee FROM acc GROUP BY day"""

STREAM_PAID_DAILY_SQL = f"""WITH {DECODED_CTE}
SELECT day, count(*) FILTER (WHERE paid) AS paid_orders, CAST(sum(fee) AS BIGINT) AS paid_fee FROM acc GROUP BY day"""

COUNTERS_FLAT_SQL = f"""WITH {DECODED_CTE},
d AS (SELECT day, count(*) FILTER (WHERE paid) AS paid_orders, CAST(sum(fee) AS BIGINT) AS paid_fee
      FROM acc GROUP BY day)
SELECT 'Count-' || day AS key, paid_orders AS value FROM d
UNION ALL SELECT 'Fee-' || day AS key, paid_fee AS value FROM d"""

_MEASURES = "count(*) AS total, count(*) FILTER (WHERE paid) AS success, CAST(sum(fee) AS BIGINT) AS fee"

PAYMENTS_DAILY_SQL = f"""WITH {DECODED_CTE}
SELECT day, {_MEASURES} FROM acc GROUP BY day"""

PAYMENTS_HOURLY_SQL = f"""WITH {DECODED_CTE}
SELECT day, hour, {_MEASURES} FROM acc GROUP BY day, hour"""

PAYMENTS_BY_MINUTE_SQL = f"""WITH {DECODED_CTE}
SELECT day, hour, minute, {_MEASURES} FROM acc GROUP BY day, hour, minute"""

PAYMENTS_DAY_HOUR_SQL = f"""WITH {DECODED_CTE}
SELECT day, NULL::VARCHAR AS hour, {_MEASURES} FROM acc GROUP BY day
UNION ALL SELECT day, hour, {_MEASURES} FROM acc GROUP BY day, hour"""

COUNTERS_HASH_SQL = f"""WITH {DECODED_CTE},
t AS (SELECT day, NULL::VARCHAR AS hour, {_MEASURES} FROM acc GROUP BY day
      UNION ALL SELECT day, hour, {_MEASURES} FROM acc GROUP BY day, hour)
SELECT '_' || day AS key, 'total' || coalesce(hour, '') AS field, total AS value FROM t
UNION ALL SELECT '_' || day, 'success' || coalesce(hour, ''), success FROM t
UNION ALL SELECT '_' || day, 'fee' || coalesce(hour, ''), fee FROM t"""

DUPLICATE_ORDERS_AUDIT_SQL = f"""WITH {DECODED_CTE}
SELECT orderid, count(*) AS n_msgs, count(*) FILTER (WHERE paid) AS paid_msgs,
       CAST(coalesce(sum(fee) FILTER (WHERE paid) - max(fee) FILTER (WHERE paid), 0) AS BIGINT) AS extra_fee
FROM acc WHERE orderid IS NOT NULL GROUP BY orderid HAVING count(*) >= 2"""

COURSE_REVENUE_RANKING_SQL = f"""WITH {DECODED_CTE},
c AS (SELECT courseid, count(*) AS orders, count(*) FILTER (WHERE paid) AS paid_orders,
             CAST(sum(fee) AS BIGINT) AS paid_fee FROM acc GROUP BY courseid)
SELECT CAST(row_number() OVER (ORDER BY paid_fee DESC, paid_orders DESC, courseid ASC NULLS LAST) AS INTEGER) AS rank,
       courseid, orders, paid_orders, paid_fee FROM c"""

LATE_PAYMENTS_DAILY_SQL = f"""WITH {DECODED_CTE},
t AS (SELECT day, "timestamp" AS ts,
             try_strptime(time || '+0800', '%Y%m%d%H%M%S%z') AS event_ts,
             try_strptime(day || '000000+0800', '%Y%m%d%H%M%S%z') AS day_start FROM acc)
SELECT day, count(*) AS msgs,
       count(*) FILTER (WHERE event_ts IS NOT NULL AND ts >= day_start + INTERVAL 1 DAY) AS late,
       CAST(max(CASE WHEN event_ts IS NOT NULL
                     THEN floor((epoch_us(ts) - epoch_us(event_ts)) / 1000000.0) END) AS BIGINT) AS max_delay_sec
FROM t GROUP BY day"""

PAYMENT_PUBLISH_SQL = f"""WITH {DECODED_CTE}
SELECT (SELECT min(topic) FROM payment_msgs) AS topic,
       row_number() OVER (ORDER BY "timestamp", topic, "partition", "offset") AS seq,
       CAST(row_number() OVER (ORDER BY "timestamp", topic, "partition", "offset") AS VARCHAR) AS key,
       json_object('time', time, 'userid', userid, 'courseid', courseid, 'orderid', orderid,
                   'flag', flag, 'fee', CAST(fee AS VARCHAR))::VARCHAR AS value
FROM acc"""

PAYMENTS_SQL = {
    "payment_stream_scan": PAYMENT_STREAM_SCAN_SQL,
    "payment_decode": PAYMENT_DECODE_SQL,
    "payment_decode_rejects": PAYMENT_DECODE_REJECTS_SQL,
    "payment_time_buckets": PAYMENT_TIME_BUCKETS_SQL,
    "paid_orders_daily": PAID_ORDERS_DAILY_SQL,
    "paid_fee_daily": PAID_FEE_DAILY_SQL,
    "payments_daily": PAYMENTS_DAILY_SQL,
    "payments_hourly": PAYMENTS_HOURLY_SQL,
    "payments_by_minute": PAYMENTS_BY_MINUTE_SQL,
    "payments_day_hour_batch": PAYMENTS_DAY_HOUR_SQL,
    "stream_paid_daily": STREAM_PAID_DAILY_SQL,
    "stream_payments_day_hour": PAYMENTS_DAY_HOUR_SQL,
    "stream_payments_by_minute": PAYMENTS_BY_MINUTE_SQL,
    "stream_payment_rejects": PAYMENT_DECODE_REJECTS_SQL,
    "counters_flat": COUNTERS_FLAT_SQL,
    "counters_hash": COUNTERS_HASH_SQL,
    "duplicate_orders_audit": DUPLICATE_ORDERS_AUDIT_SQL,
    "course_revenue_ranking": COURSE_REVENUE_RANKING_SQL,
    "late_payments_daily": LATE_PAYMENTS_DAILY_SQL,
    "payment_publish": PAYMENT_PUBLISH_SQL,
}

COURSE_HOURLY_REVENUE_SQL = f"""WITH {DECODED_CTE}
SELECT courseid, hour, count(*) FILTER (WHERE paid) AS paid_orders, CAST(sum(fee) AS BIGINT) AS paid_fee
FROM acc GROUP BY ALL"""

PAYMENTS_SQL["course_hourly_revenue"] = COURSE_HOURLY_REVENUE_SQL
