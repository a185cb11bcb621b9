"""Reference SQL (DuckDB dialect) for the calendar and holiday jobs."""

from __future__ import annotations

HOLIDAYS = """
hd AS (
  SELECT CAST(substr(trim(holiday_date), 1, 10) AS DATE) AS holiday_date,
         min(CASE WHEN holiday_name IS NOT NULL
                  THEN struct_pack(k := lower(rtrim(holiday_name)), v := holiday_name) END).v AS holiday_name,
         count(DISTINCT holiday_name) AS names_count
  FROM holiday_sheet WHERE holiday_date IS NOT NULL
  GROUP BY 1
)"""

HOLIDAY_DATES_SQL = "WITH " + HOLIDAYS + "\nSELECT holiday_date, holiday_name, names_count FROM hd"

DIM_DATE_SQL = (
    "WITH "
    + HOLIDAYS
    + """,
days AS (
  SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2000-01-01', DATE '2099-12-31', INTERVAL 1 DAY) t(d)
)
SELECT CAST(date - DATE '2000-01-01' + 1 AS INTEGER) AS date_key, date,
       CAST(day(date) AS INTEGER) AS day, CAST(month(date) AS INTEGER) AS month,
       strftime(date, '%B') AS month_name, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST((quarter(date) + 1) // 2 AS INTEGER) AS semester, CAST(year(date) AS INTEGER) AS year,
       CAST(dayofweek(date) + 1 AS INTEGER) AS weekday, strftime(date, '%A') AS weekday_name,
       dayofweek(date) IN (0, 6) AS is_weekend,
       hd.holiday_date IS NOT NULL AS is_holiday, hd.holiday_name
FROM days LEFT JOIN hd ON hd.holiday_date = days.date"""
)
