"""Taxi jobs: read the trip tables from a data folder, build marts, write them.

Every job takes the folder holding the input tables and writes below the
session's shared folder (``quarry.session.output_path``) unless an explicit
output path is given.  Jobs return the DataFrame of what they produced, read
back from the written output where the output is the product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import taxi, trip_audit
from quarry.session import input_key, load, output_path, run_path
from quarry.sources import jdbc, landing, reports, trip_csv, warehouse

DAILY_COST_SCHEMA = "payment_type string, dt date, avg_trip_cost double, avg_km_cost double"
REVENUE_SCHEMA = (
    "dt date, vendor_id string, payment_type int, ratecode_id int, sum_amount double, "
    "avg_tips double, rate_name string, vendor_name string, payment_name string"
)
DAILY_TIPS_SCHEMA = "payment_type string, dt date, tips_avg_amount double, passengers_count int"
MONTHLY_TIPS_HEADER = ["Payment Type", "Month", "Tips average amount"]


def trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "trips")


def trip_daily_cost_report(
    spark: SparkSession, data_dir: str, year: int = 2020, month: int = 1, out: str | None = None
) -> DataFrame:
    """One month's average trip cost and cost per distance, as a one-file CSV (newest day first)."""
    out = out or run_path(spark, data_dir, "reports", "trip_daily_cost")
    report = taxi.daily_cost_report(trips_table(spark, data_dir), year, month)
    reports.write_single_csv(report, out, [F.col("dt").desc(), F.col("payment_type").asc()])
    return reports.read_csv_report(spark, out, spark_schema(spark, DAILY_COST_SCHEMA))


def trip_daily_revenue_mart(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    jdbc_url: str | None = None,
    jdbc_table: str = "daily_revenue_mart",
    jdbc_properties: dict | None = None,
) -> DataFrame:
    """Daily revenue mart over all trips, named from the three code dimensions, as one CSV file.

    With ``jdbc_url`` the mart is also appended to a database table.
    """
    out = out or run_path(spark, data_dir, "marts", "trip_daily_revenue")
    mart = taxi.daily_revenue_mart(trips_table(spark, data_dir))
    reports.write_single_csv(mart, out, [F.col("dt").desc(), F.col("vendor_id").asc()])
    written = reports.read_csv_report(spark, out, spark_schema(spark, REVENUE_SCHEMA))
    if jdbc_url:
        jdbc.append(written, jdbc_url, jdbc_table, jdbc_properties or {})
    return written


def table_name(data_dir: str, name: str, database: str = "taxi") -> str:
    """The catalog name of an input folder's own table."""
    return f"{database}.{name}_{input_key(data_dir).rpartition('-')[2]}"


def trip_warehouse_load(spark: SparkSession, data_dir: str, location: str | None = None, table: str | None = None) -> DataFrame:
    """Load trips into a Parquet table partitioned by pickup day and return its content.

    Only the days present in the input are replaced, in storage and in the catalog.
    """
    location = location or output_path(spark, "warehouse", "trips_by_day", input_key(data_dir))
    rows = taxi.warehouse_rows(trips_table(spark, data_dir))
    warehouse.overwrite_partitions(rows, location, "dt")
    return warehouse.register_days(spark, table or table_name(data_dir, "trips_by_day"), location, rows.schema, "dt", rows)


def trip_daily_tips_mart(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """Yearly tips mart from the day-partitioned table, which is loaded first if the catalog lacks it.

    The mart replaces the rows of its declared table by position, cast to the table's types.
    """
    days, mart = table_name(data_dir, "trips_by_day"), table_name(data_dir, "daily_tips_mart")
    table = spark.table(days) if spark.catalog.tableExists(days) else trip_warehouse_load(spark, data_dir)
    location = output_path(spark, "marts", "trip_daily_tips", input_key(data_dir))
    warehouse.declare_table(spark, mart, DAILY_TIPS_SCHEMA, location)
    narrow = table.select("dt", "payment_type", "tip_amount", "passenger_count")
    return warehouse.insert_overwrite(taxi.daily_tips_mart(narrow, year), mart, location)


def trip_external_csv_table(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every row of an external table over a folder of headed trip CSV files, under the declared types.

    Without ``folder`` the landed payloads are first written to one, a file each.
    """
    if not folder:
        folder = run_path(spark, data_dir, "landing", "trip_csv")
        landing.land_files(load(spark, data_dir, "feed_files"), "trip_csv", folder)
    table = warehouse.declare_csv_table(spark, table_name(folder, "trips_csv"), folder, trip_csv.TRIP_COLUMNS)
    return landing.typed_table(table)


def trip_table_overwrite(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Replace a typed trip table with the rows of the CSV table, by position: the pickup time gives way to its date as text."""
    name, location = table_name(data_dir, "trips_replaced"), output_path(spark, "warehouse", "trips_replaced", input_key(data_dir))
    columns = [f"{n} {'string' if n == 'tpep_pickup_datetime' else t.simpleString()}" for n, t in trip_csv.TRIP_FIELDS]
    warehouse.declare_table(spark, name, ", ".join(columns), location)
    source = trip_external_csv_table(spark, data_dir, folder)
    dated = [F.to_date(c).alias("dt") if c == "tpep_pickup_datetime" else F.col(c) for c in source.columns]
    return warehouse.insert_overwrite(source.select(*dated), name, location)


def trip_csv_inferred_scan(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Type and filled values of every column of the landed trip CSV files, read by header name.

    The whole table, under its names and inferred types, is written to ``out``.
    """
    table, report = landing.inferred_table(*landing.named_fields(load(spark, data_dir, "feed_files")))
    table.write.parquet(out or run_path(spark, data_dir, "ingest", "trip_csv_inferred"))
    return report


def trip_monthly_tips_report(
    spark: SparkSession, data_dir: str, year: str = "2020", out: str | None = None
) -> DataFrame:
    """Monthly mean tips per raw payment code straight from landed CSV lines, as a headed CSV."""
    out = out or run_path(spark, data_dir, "reports", "trip_monthly_tips")
    report = taxi.monthly_tips_report(trip_csv.tip_lines(load(spark, data_dir, "feed_files"), year))
    reports.write_single_csv(
        report,
        out,
        ["month", "payment_code"],
        header=True,
        columns=[F.col(c).alias(h) for c, h in zip(["payment_type", "month", "tips_avg"], MONTHLY_TIPS_HEADER)],
    )
    return report


def trip_csv_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Parse landed trip CSV files into a typed Parquet table, quarantining malformed lines."""
    out = out or run_path(spark, data_dir, "ingest", "trip_csv")
    trips, bad = trip_csv.parse_trip_files(load(spark, data_dir, "feed_files"))
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    trips.write.mode("overwrite").parquet(f"{out}/trips")
    return spark.read.parquet(f"{out}/trips")


def trip_sources_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips from the table and from the landed CSV files, one schema, duplicates kept."""
    parsed, _ = trip_csv.parse_trip_files(load(spark, data_dir, "feed_files"))
    return taxi.union_sources(trips_table(spark, data_dir), parsed, trip_csv.TRIP_COLUMNS)


def trip_sample(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A seeded uniform sample of n trips; repeated rows are drawn as separate copies."""
    columns = trip_csv.TRIP_COLUMNS
    copies = trips_table(spark, data_dir).groupBy(*columns).count()
    rows = copies.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("count"))))
    return taxi.seeded_sample(rows, n, seed, [*map(F.col, columns), F.col("copy")]).select(*columns)


def trip_calendar_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return taxi.calendar_attributes(trips_table(spark, data_dir))


def zone_fare_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return taxi.fare_quantiles_approx(trips_table(spark, data_dir))


def trip_fleet_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet size the city needs: the most trips under way at once on each day, and when."""
    return trip_audit.fleet_peak(trips_table(spark, data_dir))


def trip_repeat_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats among each day's trip rows and what they add to its revenue."""
    return trip_audit.repeat_audit(trips_table(spark, data_dir).select(*trip_csv.TRIP_COLUMNS))


def spark_schema(spark: SparkSession, ddl: str):
    """A StructType from a DDL string, parsed by Spark itself."""
    return spark.createDataFrame([], ddl).schema


# DuckDB statements stating what the taxi queries return, over views named
# after the tables.  Rounding is done in integer cents, half away from zero.
DAILY_COST_REPORT_SQL = """
WITH g AS (
  SELECT payment_type AS code, CAST(tpep_pickup_datetime AS DATE) AS dt,
         SUM(CAST(round(total_amount * 100) AS BIGINT)) AS s,
         COUNT(total_amount) AS n,
         SUM(CAST(round(trip_distance * 100) AS BIGINT)) AS d
  FROM trips
  WHERE vendor_id IS NOT NULL
    AND tpep_pickup_datetime >= TIMESTAMP '2020-01-01' AND tpep_pickup_datetime < TIMESTAMP '2020-02-01'
    AND payment_type BETWEEN 1 AND 6
  GROUP BY 1, 2)
SELECT p.name AS payment_type, g.dt,
       CASE WHEN n = 0 THEN NULL ELSE sign(s) * ((2 * abs(s) + n) // (2 * n)) / 100.0 END AS avg_trip_cost,
       CASE WHEN d IS NULL OR d = 0 OR s IS NULL THEN NULL
            ELSE sign(s) * sign(d) * ((2 * abs(s) * 100 + abs(d)) // (2 * abs(d))) / 100.0 END AS avg_km_cost
FROM g JOIN (VALUES (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'),
                    (5, 'Unknown'), (6, 'Voided trip')) p(code, name) ON g.code = p.code
"""

DAILY_REVENUE_MART_SQL = """
WITH g AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS dt, vendor_id, payment_type, ratecode_id,
         SUM(CAST(round(total_amount * 100) AS BIGINT)) / 100.0 AS sum_amount,
         SUM(CAST(round(tip_amount * 100) AS BIGINT)) / (COUNT(tip_amount) * 100.0) AS avg_tips
  FROM trips
  WHERE vendor_id IS NOT NULL AND payment_type IS NOT NULL AND ratecode_id IS NOT NULL
  GROUP BY 1, 2, 3, 4)
SELECT g.dt, g.vendor_id, g.payment_type, g.ratecode_id, g.sum_amount, g.avg_tips,
       r.name AS rate_name, v.name AS vendor_name, p.name AS payment_name
FROM g
JOIN (VALUES (1, 'Standard rate'), (2, 'JFK'), (3, 'Newark'), (4, 'Nassau or Westchester'),
             (5, 'Negotiated fare'), (6, 'Group ride')) r(code, name) ON g.ratecode_id = r.code
JOIN (VALUES (1, 'Creative Mobile Technologies, LLC'), (2, 'VeriFone Inc')) v(code, name)
  ON TRY_CAST(g.vendor_id AS BIGINT) = v.code
JOIN (VALUES (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'),
             (5, 'Unknown'), (6, 'Voided trip')) p(code, name) ON g.payment_type = p.code
"""

CALENDAR_ATTRIBUTES_SQL = """
SELECT DISTINCT tpep_pickup_datetime AS pickup,
       strftime(tpep_pickup_datetime, '%Y-%m-%d') AS ds,
       strftime(tpep_pickup_datetime, '%Y%m%d') AS ds_nodash,
       strftime(tpep_pickup_datetime, '%Y-%m-%dT%H:%M:%S') AS ts_iso,
       CAST(isodow(tpep_pickup_datetime) - 1 AS INTEGER) AS weekday,
       CAST(CAST(tpep_pickup_datetime AS DATE) - INTERVAL 5 DAY AS DATE) AS five_days_before,
       CAST(year(tpep_pickup_datetime) AS INTEGER) AS year,
       epoch_ms(tpep_pickup_datetime) AS epoch_ms
FROM trips WHERE tpep_pickup_datetime IS NOT NULL
"""

WAREHOUSE_LOAD_SQL = """
SELECT vendor_id, tpep_dropoff_datetime, passenger_count, trip_distance, ratecode_id,
       store_and_fwd_flag, pulocation_id, dolocation_id, payment_type, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
       strftime(tpep_pickup_datetime, '%Y-%m-%d') AS dt
FROM trips
"""

DAILY_TIPS_MART_SQL = """
WITH g AS (
  SELECT payment_type AS code, CAST(tpep_pickup_datetime AS DATE) AS dt,
         SUM(CAST(round(tip_amount * 100) AS BIGINT)) AS s, COUNT(tip_amount) AS n,
         SUM(passenger_count) AS pc
  FROM trips
  WHERE tpep_pickup_datetime >= TIMESTAMP '2020-01-01' AND tpep_pickup_datetime < TIMESTAMP '2021-01-01'
    AND payment_type BETWEEN 1 AND 6
  GROUP BY 1, 2)
SELECT p.name AS payment_type, g.dt,
       CASE WHEN n = 0 THEN NULL ELSE sign(s) * ((2 * abs(s) + n) // (2 * n)) / 100.0 END AS tips_avg_amount,
       CAST(pc AS INTEGER) AS passengers_count
FROM g JOIN (VALUES (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'),
                    (5, 'Unknown'), (6, 'Voided trip')) p(code, name) ON g.code = p.code
"""

FARE_QUANTILE_COUNTS_SQL = """
SELECT pulocation_id, COUNT(total_amount) AS n
FROM trips WHERE total_amount IS NOT NULL GROUP BY 1
"""

MONTHLY_TIPS_REPORT_SQL = """
WITH lines AS (
  SELECT unnest(string_split(decode(payload), chr(10))) AS line FROM feed_files WHERE source = 'trip_csv'),
f AS (SELECT string_split(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), ',') AS f FROM lines),
t AS (
  SELECT substr(f[2], 1, 7) AS month, f[10] AS payment_code, CAST(f[14] AS DOUBLE) AS tip
  FROM f
  WHERE len(f) >= 14 AND substr(f[2], 1, 4) = '2020'
    AND regexp_full_match(f[14], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')),
g AS (
  SELECT month, payment_code, SUM(CAST(round(tip * 100) AS BIGINT)) AS s, COUNT(*) AS n
  FROM t GROUP BY 1, 2)
SELECT CASE payment_code WHEN '1' THEN 'Credit card' WHEN '2' THEN 'Cash' WHEN '3' THEN 'No charge'
            WHEN '4' THEN 'Dispute' WHEN '5' THEN 'Unknown' WHEN '6' THEN 'Voided trip'
            ELSE 'Undefined' END AS payment_type,
       month, payment_code,
       sign(s) * ((2 * abs(s) + n) // (2 * n)) / 100.0 AS tips_avg
FROM g
"""

TRIP_CSV_INGEST_SQL = """
WITH files AS (
  SELECT file_id, string_split(decode(payload), chr(10)) AS arr FROM feed_files WHERE source = 'trip_csv'),
lines AS (
  SELECT file_id, CAST(generate_subscripts(arr, 1) AS INTEGER) AS line_no,
         regexp_replace(unnest(arr), '\\r$', '') AS line
  FROM files),
s AS (
  SELECT file_id, line_no, string_split(line, ',') AS f FROM lines WHERE line_no > 1 AND line <> '')
SELECT file_id, line_no,
  NULLIF(f[1], '') AS vendor_id,
  CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?')
       THEN TRY_CAST(f[2] AS TIMESTAMP) END AS tpep_pickup_datetime,
  CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?')
       THEN TRY_CAST(f[3] AS TIMESTAMP) END AS tpep_dropoff_datetime,
  CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS passenger_count,
  CASE WHEN regexp_full_match(f[5], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN TRY_CAST(f[5] AS DOUBLE) END AS trip_distance,
  CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS ratecode_id,
  NULLIF(f[7], '') AS store_and_fwd_flag,
  CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS INTEGER) END AS pulocation_id,
  CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN TRY_CAST(f[9] AS INTEGER) END AS dolocation_id,
  CASE WHEN regexp_full_match(f[10], '[+-]?[0-9]+') THEN TRY_CAST(f[10] AS INTEGER) END AS payment_type,
  CASE WHEN regexp_full_match(f[11], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN TRY_CAST(f[11] AS DOUBLE) END AS fare_amount,
  CASE WHEN regexp_full_match(f[12], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN TRY_CAST(f[12] AS DOUBLE) END AS extra,
  CASE WHEN regexp_full_match(f[13], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN TRY_CAST(f[13] AS DOUBLE) END AS mta_tax,
  CASE WHEN regexp_full_match(f[14], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN TRY_CAST(f[14] AS DOUBLE) END AS tip_amount,
  CASE WHEN regexp_full_match(f[15], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN TRY_CAST(f[15] AS DOUBLE) END AS tolls_amount,
  CASE WHEN regexp_full_match(f[16], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN TRY_CAST(f[16] AS DOUBLE) END AS improvement_surcharge,
  CASE WHEN regexp_full_match(f[17], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN TRY_CAST(f[17] AS DOUBLE) END AS total_amount,
  CASE WHEN regexp_full_match(f[18], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN TRY_CAST(f[18] AS DOUBLE) END AS congestion_surcharge
FROM s WHERE len(f) = 18
"""

TRIP_COLUMN_LIST = (
    "vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, "
    "ratecode_id, store_and_fwd_flag, pulocation_id, dolocation_id, payment_type, fare_amount, extra, "
    "mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge"
)

SOURCES_UNION_SQL = (
    f"SELECT {TRIP_COLUMN_LIST}, 'table' AS origin FROM trips UNION ALL "
    f"SELECT {TRIP_COLUMN_LIST}, 'csv' AS origin FROM ({TRIP_CSV_INGEST_SQL})"
)

FLEET_PEAK_SQL = """
WITH t AS (SELECT tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d FROM trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
e AS (SELECT p AS ts, 1 AS delta FROM t UNION ALL SELECT d, -1 FROM t UNION ALL SELECT DISTINCT date_trunc('day', p), 0 FROM t),
m AS (SELECT ts, SUM(SUM(delta)) OVER (ORDER BY ts) AS n FROM e GROUP BY ts),
s AS (SELECT CAST(p AS DATE) AS dt, COUNT(*) AS n_started FROM t GROUP BY 1)
SELECT dt, n_started, CAST(max(n) AS BIGINT) AS peak_trips, arg_max(ts, (n, -epoch_us(ts))) AS peak_at
FROM s JOIN m ON CAST(ts AS DATE) = dt GROUP BY 1, 2
"""

REPEAT_AUDIT_SQL = """
WITH c AS (SELECT *, COUNT(*) AS copies FROM trips GROUP BY ALL)
SELECT CAST(tpep_pickup_datetime AS DATE) AS dt, CAST(SUM(copies) AS BIGINT) AS n_rows, CAST(SUM(copies - 1) AS BIGINT) AS n_repeats,
       COALESCE(SUM(CAST(round(total_amount * 100) AS BIGINT) * (copies - 1)), 0) / 100.0 AS repeated_amount
FROM c GROUP BY 1
"""
