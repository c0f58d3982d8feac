"""Reference SQL (DuckDB dialect) for the delimited-text jobs, used to test them."""

from __future__ import annotations

from sitepulse.sources.delimited import DECIMAL_TEXT, INTEGER_TEXT

_TRIM = r"regexp_replace(x, '^\s+|\s+$', '', 'g')"

STAFF_CTE = f"""
s AS (
  SELECT file, line, list_transform(string_split(line, ','), lambda x: {_TRIM}) AS f
  FROM staff_lines WHERE regexp_replace(line, '^\\s+|\\s+$', '', 'g') <> ''
),
t AS (
  SELECT *, len(f) AS n,
    CASE WHEN regexp_matches(f[1], '{INTEGER_TEXT}') THEN TRY_CAST(f[1] AS BIGINT) END AS id,
    f[2] AS name,
    CASE f[3] WHEN '0' THEN '男' WHEN '1' THEN '女' ELSE '未知' END AS gender,
    CASE WHEN regexp_matches(f[4], '{INTEGER_TEXT}') THEN TRY_CAST(f[4] AS BIGINT) END AS salary,
    CASE WHEN regexp_matches(f[5], '{INTEGER_TEXT}') THEN TRY_CAST(f[5] AS BIGINT) END AS comm,
    CASE WHEN regexp_matches(f[4], '{DECIMAL_TEXT}') THEN TRY_CAST(f[4] AS DOUBLE) END AS salary_d,
    CASE WHEN regexp_matches(f[5], '{DECIMAL_TEXT}') THEN TRY_CAST(f[5] AS DOUBLE) END AS comm_d
  FROM s
)"""

DELIMITED_SCAN_SQL = f"""WITH {STAFF_CTE}
SELECT id, name, gender, salary, comm FROM t
WHERE n = 5 AND id IS NOT NULL AND salary IS NOT NULL AND comm IS NOT NULL"""

DELIMITED_SCAN_SCHEMA_SQL = f"""WITH {STAFF_CTE}
SELECT id, name, gender, salary_d AS salary, comm_d AS comm FROM t
WHERE n = 5 AND id IS NOT NULL AND salary_d IS NOT NULL AND comm_d IS NOT NULL"""

STAFF_REJECTS_SQL = f"""WITH {STAFF_CTE}
SELECT file, line, CASE WHEN n <> 5 THEN 'fields' ELSE 'number' END AS reason FROM t
WHERE n <> 5 OR id IS NULL OR salary IS NULL OR comm IS NULL"""

DECODE_GENDER_SQL = f"""WITH {STAFF_CTE}
SELECT DISTINCT f[3] AS code, gender FROM t WHERE n >= 3"""

CAST_TO_SCHEMA_SQL = f"""WITH {STAFF_CTE}
SELECT line, id, name, salary_d AS salary, comm FROM t WHERE n = 5"""

PRODUCT_CTE = f"""
p AS (
  SELECT file, line, string_split(line, ' ') AS f FROM product_lines WHERE line <> ''
),
q AS (
  SELECT *, len(f) AS n, f[1] AS name,
    CASE WHEN regexp_matches(f[2], '{INTEGER_TEXT}') THEN TRY_CAST(f[2] AS INTEGER) END AS price,
    CASE WHEN regexp_matches(f[3], '{INTEGER_TEXT}') THEN TRY_CAST(f[3] AS INTEGER) END AS store
  FROM p
),
ok AS (SELECT name, price, store FROM q WHERE n = 3 AND price IS NOT NULL AND store IS NOT NULL)"""

PRODUCT_SCAN_SQL = f"WITH {PRODUCT_CTE} SELECT * FROM ok"

PRODUCT_REJECTS_SQL = f"""WITH {PRODUCT_CTE}
SELECT file, line, CASE WHEN n <> 3 THEN 'fields' ELSE 'number' END AS reason FROM q
WHERE n <> 3 OR price IS NULL OR store IS NULL"""

PRODUCTS_BY_PRICE_SQL = f"""WITH {PRODUCT_CTE}
SELECT row_number() OVER (ORDER BY price DESC, name ASC, store ASC) AS pos, name, price, store FROM ok"""

PRODUCTS_BY_PRICE_STOCK_SQL = f"""WITH {PRODUCT_CTE}
SELECT row_number() OVER (ORDER BY price DESC, store DESC, name ASC) AS pos, name, price, store FROM ok"""

TEXT_TABLES_SQL = {
    "delimited_scan": DELIMITED_SCAN_SQL,
    "delimited_scan_schema": DELIMITED_SCAN_SCHEMA_SQL,
    "staff_load": DELIMITED_SCAN_SQL,
    "staff_rejects": STAFF_REJECTS_SQL,
    "decode_gender": DECODE_GENDER_SQL,
    "cast_to_schema": CAST_TO_SCHEMA_SQL,
    "product_scan": PRODUCT_SCAN_SQL,
    "product_rejects": PRODUCT_REJECTS_SQL,
    "products_by_price": PRODUCTS_BY_PRICE_SQL,
    "products_by_price_stock": PRODUCTS_BY_PRICE_STOCK_SQL,
}
