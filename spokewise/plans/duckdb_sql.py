"""Each query stated in plain SQL for DuckDB, over the input tables registered as views by name.

Each statement states what a named query returns in plain SQL, written
independently of the Spark code (brute-force joins where the Spark version
uses a cleverer plan), so the two can be compared row for row.
"""

from __future__ import annotations

from spokewise.functions.geo import NY_LONG_ISLAND_FT

# Trip ingest in SQL: file selection, null markers, both time layouts,
# whole-file rejection, id = file ordinal * 2^32 + line number.
TRIP_LINES_SQL = r"""
raw_lines AS (
  SELECT source_file, line_number, 'legacy' AS layout,
         trip_duration, start_time, stop_time, start_station_id, start_station_name,
         start_station_latitude, start_station_longitude, end_station_id, end_station_name,
         end_station_latitude, end_station_longitude, bike_id, user_type, birth_year, gender,
         CAST(NULL AS VARCHAR) AS ride_id, CAST(NULL AS VARCHAR) AS rideable_type
  FROM legacy_rides
  UNION ALL
  SELECT source_file, line_number, 'modern',
         NULL, start_time, stop_time, start_station_id, start_station_name,
         start_station_latitude, start_station_longitude, end_station_id, end_station_name,
         end_station_latitude, end_station_longitude, NULL, user_type, NULL, NULL,
         ride_id, rideable_type
  FROM modern_rides
),
kept AS (
  SELECT * FROM raw_lines
  WHERE regexp_matches(source_file, '^[^/]+/[^/]+/[^/]+$') OR regexp_matches(source_file, '^2024[^/]*$')
),
scrubbed AS (
  SELECT source_file, line_number,
    CASE WHEN trip_duration IN ('', '\N') THEN NULL ELSE trip_duration END AS trip_duration,
    CASE WHEN start_time IN ('', '\N') THEN NULL ELSE start_time END AS start_time,
    CASE WHEN stop_time IN ('', '\N') THEN NULL ELSE stop_time END AS stop_time,
    CASE WHEN start_station_id IN ('', '\N') THEN NULL ELSE start_station_id END AS start_station_id,
    CASE WHEN start_station_name IN ('', '\N') THEN NULL ELSE start_station_name END AS start_station_name,
    CASE WHEN start_station_latitude IN ('', '\N') THEN NULL ELSE start_station_latitude END AS slat,
    CASE WHEN start_station_longitude IN ('', '\N') THEN NULL ELSE start_station_longitude END AS slon,
    CASE WHEN end_station_id IN ('', '\N') THEN NULL ELSE end_station_id END AS end_station_id,
    CASE WHEN end_station_name IN ('', '\N') THEN NULL ELSE end_station_name END AS end_station_name,
    CASE WHEN end_station_latitude IN ('', '\N') THEN NULL ELSE end_station_latitude END AS elat,
    CASE WHEN end_station_longitude IN ('', '\N') THEN NULL ELSE end_station_longitude END AS elon,
    CASE WHEN bike_id IN ('', '\N') THEN NULL ELSE bike_id END AS bike_id,
    CASE WHEN user_type IN ('', '\N') THEN NULL ELSE user_type END AS user_type,
    CASE WHEN birth_year IN ('', '\N', 'NULL') THEN NULL ELSE birth_year END AS birth_year,
    CASE WHEN gender IN ('', '\N', 'NULL') THEN NULL ELSE gender END AS gender,
    CASE WHEN ride_id IN ('', '\N') THEN NULL ELSE ride_id END AS ride_id,
    CASE WHEN rideable_type IN ('', '\N') THEN NULL ELSE rideable_type END AS rideable_type
  FROM kept
),
typed AS (
  SELECT source_file, line_number,
    trip_duration AS t_dur, TRY_CAST(trip_duration AS DOUBLE) AS trip_duration,
    start_time AS t_start,
    CASE WHEN regexp_matches(start_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$') THEN TRY_CAST(start_time AS TIMESTAMP)
         ELSE coalesce(try_strptime(start_time, '%m/%d/%Y %H:%M:%S'), try_strptime(start_time, '%m/%d/%Y %H:%M')) END AS start_time,
    stop_time AS t_stop,
    CASE WHEN regexp_matches(stop_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$') THEN TRY_CAST(stop_time AS TIMESTAMP)
         ELSE coalesce(try_strptime(stop_time, '%m/%d/%Y %H:%M:%S'), try_strptime(stop_time, '%m/%d/%Y %H:%M')) END AS stop_time,
    start_station_id, start_station_name, end_station_id, end_station_name,
    slat AS t_slat, TRY_CAST(slat AS DECIMAL(18,15)) AS slat,
    slon AS t_slon, TRY_CAST(slon AS DECIMAL(18,15)) AS slon,
    elat AS t_elat, TRY_CAST(elat AS DECIMAL(18,15)) AS elat,
    elon AS t_elon, TRY_CAST(elon AS DECIMAL(18,15)) AS elon,
    bike_id AS t_bike, TRY_CAST(bike_id AS INTEGER) AS bike_id,
    user_type,
    birth_year AS t_by, CAST(round(TRY_CAST(birth_year AS DECIMAL(38,10))) AS INTEGER) AS birth_year,
    gender AS t_g, CAST(round(TRY_CAST(gender AS DECIMAL(38,10))) AS INTEGER) AS gender,
    ride_id, rideable_type
  FROM scrubbed
),
flagged AS (
  SELECT *,
    (t_dur IS NOT NULL AND trip_duration IS NULL) OR (t_start IS NOT NULL AND start_time IS NULL)
    OR (t_stop IS NOT NULL AND stop_time IS NULL) OR (t_slat IS NOT NULL AND slat IS NULL)
    OR (t_slon IS NOT NULL AND slon IS NULL) OR (t_elat IS NOT NULL AND elat IS NULL)
    OR (t_elon IS NOT NULL AND elon IS NULL) OR (t_bike IS NOT NULL AND bike_id IS NULL)
    OR (t_by IS NOT NULL AND birth_year IS NULL) OR (t_g IS NOT NULL AND gender IS NULL) AS bad
  FROM typed
),
files AS (
  SELECT source_file, NOT bool_or(bad) AS file_ok,
         row_number() OVER (ORDER BY source_file) AS ordinal
  FROM flagged GROUP BY source_file
),
lines AS (
  SELECT f.*, CAST(files.ordinal * 4294967296 + f.line_number AS BIGINT) AS id
  FROM flagged f JOIN files USING (source_file) WHERE files.file_ok
)
"""


def _norm(col: str) -> str:
    return (
        f"CASE WHEN start_time >= TIMESTAMP '2021-02-01 00:00:00' THEN "
        f"(CASE WHEN regexp_matches({col}, '^\\d+\\.\\d$') THEN {col} || '0' ELSE {col} END) "
        f"WHEN start_time < TIMESTAMP '2021-02-01 00:00:00' THEN regexp_replace({col}, '\\.00?$', '') END"
    )


TRIPS_SQL = (
    "WITH "
    + TRIP_LINES_SQL
    + """,
trips AS (
  SELECT id, trip_duration, start_time, stop_time,
    """
    + _norm("start_station_id")
    + """ AS start_station_id,
    """
    + _norm("end_station_id")
    + """ AS end_station_id,
    bike_id, user_type, birth_year, gender, ride_id, rideable_type,
    nullif(slat, 0) AS start_latitude, nullif(slon, 0) AS start_longitude,
    nullif(elat, 0) AS end_latitude, nullif(elon, 0) AS end_longitude,
    start_station_name, end_station_name
  FROM lines WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
)
"""
)

HOLIDAYS_SQL = (
    "(DATE '2013-07-04', DATE '2013-09-02', DATE '2013-11-28', DATE '2013-11-29', DATE '2013-12-24', "
    "DATE '2013-12-25', DATE '2014-01-01', DATE '2014-01-20', DATE '2014-02-17', DATE '2014-05-26', "
    "DATE '2014-07-04', DATE '2014-09-01', DATE '2014-11-27', DATE '2014-11-28', DATE '2014-12-24', "
    "DATE '2014-12-25', DATE '2015-01-01', DATE '2015-01-19', DATE '2015-02-16', DATE '2015-05-25', "
    "DATE '2015-07-03', DATE '2015-09-07', DATE '2015-11-26', DATE '2015-11-27', DATE '2015-12-24', "
    "DATE '2015-12-25')"
)

RUSH = "dayofweek(start_time) BETWEEN 1 AND 5 AND hour(start_time) IN (7, 8, 9, 17, 18, 19)"
SINCE = "CAST(start_time AS DATE) >= DATE '2015-09-01'"

TRIP_INGEST_SQL = TRIPS_SQL + "SELECT * FROM trips"

DOCKLESS_TRIP_INGEST_SQL = (
    "WITH "
    + TRIP_LINES_SQL
    + """
SELECT id, trip_duration, start_time, stop_time, slat AS start_latitude, slon AS start_longitude,
       elat AS end_latitude, elon AS end_longitude, bike_id, user_type, birth_year, gender, ride_id, rideable_type
FROM lines WHERE start_station_id IS NULL OR end_station_id IS NULL
"""
)

STATION_PAIR_COUNTS_SQL = TRIPS_SQL + f"""
SELECT start_station_id, end_station_id, count(*) AS count FROM trips WHERE {SINCE} GROUP BY 1, 2"""

RUSH_HOUR_PAIR_COUNTS_SQL = TRIPS_SQL + f"""
SELECT start_station_id, end_station_id, count(*) AS count FROM trips WHERE {SINCE} AND {RUSH} GROUP BY 1, 2"""

WEEKDAY_HOURLY_PAIR_COUNTS_SQL = TRIPS_SQL + f"""
SELECT CAST(start_time AS DATE) AS date, CAST(hour(start_time) AS INTEGER) AS hour, start_station_id, end_station_id,
       count(*) AS trips
FROM trips WHERE {SINCE} AND dayofweek(start_time) BETWEEN 1 AND 5 GROUP BY 1, 2, 3, 4"""

HOURLY_PROFILE_SQL = TRIPS_SQL + f"""
SELECT CAST(hour(start_time) AS INTEGER) AS hour, dayofweek(start_time) BETWEEN 1 AND 5 AS weekday,
       count(*) AS trips, count(DISTINCT CAST(start_time AS DATE)) AS number_of_days,
       count(*) / count(DISTINCT CAST(start_time AS DATE)) AS avg
FROM trips WHERE {SINCE} GROUP BY 1, 2"""

DAILY_STATION_PRESENCE_SQL = TRIPS_SQL + """
SELECT DISTINCT CAST(start_time AS DATE) AS date, start_station_id AS station_id FROM trips
UNION
SELECT DISTINCT CAST(start_time AS DATE), end_station_id FROM trips"""

DAILY_BIKE_PRESENCE_SQL = TRIPS_SQL + """
SELECT DISTINCT CAST(start_time AS DATE) AS date, bike_id FROM trips"""


def _rolling(presence: str, key: str, out: str) -> str:
    # Brute force: every calendar day joined to every presence row of its 28-day window.
    return TRIPS_SQL + f""",
presence AS ({presence}),
days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2013-08-01', DATE '2016-01-01', INTERVAL 1 DAY) t(d))
SELECT days.date, count(DISTINCT p.{key}) AS {out}
FROM days JOIN presence p ON p.date BETWEEN days.date - INTERVAL 27 DAY AND days.date
GROUP BY days.date"""


ROLLING_ACTIVE_STATIONS_SQL = _rolling(
    "SELECT CAST(start_time AS DATE) AS date, start_station_id AS station_id FROM trips "
    "UNION SELECT CAST(start_time AS DATE), end_station_id FROM trips",
    "station_id", "stations",
)
ROLLING_ACTIVE_BIKES_SQL = _rolling(
    "SELECT DISTINCT CAST(start_time AS DATE) AS date, bike_id FROM trips", "bike_id", "bikes"
)

BIKE_NEXT_TRIP_SQL = TRIPS_SQL + """,
seq AS (
  SELECT id, bike_id, start_time, stop_time, end_station_id,
    lead(start_station_id) OVER (PARTITION BY bike_id ORDER BY start_time, id) AS next_start_station_id,
    lead(start_time) OVER (PARTITION BY bike_id ORDER BY start_time, id) AS next_start_time
  FROM trips WHERE bike_id IS NOT NULL
)
SELECT * FROM seq WHERE next_start_station_id IS NOT NULL"""

_DROPS = BIKE_NEXT_TRIP_SQL.replace("SELECT * FROM seq WHERE next_start_station_id IS NOT NULL", "")
_DROPS_CTE = _DROPS + ", drops AS (SELECT * FROM seq WHERE next_start_station_id IS NOT NULL)\n"
_MOVED = "sum(CAST(end_station_id <> next_start_station_id AS BIGINT))"

STATION_TRANSFERS_SQL = _DROPS_CTE + f"""
SELECT end_station_id, count(*) AS total_drop_offs, {_MOVED} AS transported_to_other_station
FROM drops GROUP BY 1"""

STATION_MONTH_TRANSFERS_SQL = _DROPS_CTE + f"""
SELECT CAST(date_trunc('month', stop_time) AS DATE) AS month, end_station_id, count(*) AS total_drop_offs,
       {_MOVED} AS transported_to_other_station
FROM drops GROUP BY 1, 2"""

STATION_HOUR_TRANSFERS_SQL = _DROPS_CTE + f"""
SELECT CAST(hour(stop_time) AS INTEGER) AS hour, end_station_id, count(*) AS total_drop_offs,
       {_MOVED} AS transported_to_other_station
FROM drops GROUP BY 1, 2"""

TRANSFER_RATE_SQL = _DROPS_CTE + f"""
SELECT CAST({_MOVED} AS DOUBLE) / count(*) AS frac FROM drops"""

MONTHLY_TRANSFER_RATE_SQL = _DROPS_CTE + f"""
SELECT CAST(date_trunc('month', stop_time) AS DATE) AS month, CAST({_MOVED} AS DOUBLE) / count(*) AS frac,
       count(*) AS total
FROM drops GROUP BY 1"""

_CLASSES = TRIPS_SQL + """,
subs AS (
  SELECT *, CAST(year(start_time) - birth_year AS INTEGER) AS age FROM trips
  WHERE user_type = 'Subscriber' AND gender IN (1, 2) AND birth_year >= 1920
)
"""

HOURLY_ANONYMITY_CLASSES_SQL = _CLASSES + """
SELECT date_trunc('hour', start_time) AS truncated_to_hour, start_station_id, gender, age, count(*) AS count
FROM subs GROUP BY 1, 2, 3, 4"""

DAILY_ANONYMITY_CLASSES_SQL = _CLASSES + """
SELECT CAST(start_time AS DATE) AS truncated_to_day, start_station_id, gender, age, count(*) AS count
FROM subs GROUP BY 1, 2, 3, 4"""

UNIQUE_TRIP_FRACTION_SQL = _CLASSES + """,
h AS (SELECT count(*) AS c FROM subs GROUP BY date_trunc('hour', start_time), start_station_id, gender, age),
d AS (SELECT count(*) AS c FROM subs GROUP BY CAST(start_time AS DATE), start_station_id, gender, age)
SELECT 'hourly' AS granularity, CAST(count_if(c = 1) AS DOUBLE) / sum(c) AS uniq_frac FROM h
UNION ALL
SELECT 'daily', CAST(count_if(c = 1) AS DOUBLE) / sum(c) FROM d"""

WEATHER_LOAD_SQL = """
SELECT station_id, station_name, date, precipitation, snow_depth, snowfall, max_temperature, min_temperature,
       CASE WHEN average_wind_speed = -9999 THEN NULL ELSE average_wind_speed END AS average_wind_speed
FROM weather_daily"""

ROUTE_LEGS_LOAD_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY start_station_id, end_station_id, number ORDER BY id) AS rn
  FROM route_legs) WHERE rn = 1"""

EXPECTED_DURATIONS_SQL = """
WITH legs AS (""" + ROUTE_LEGS_LOAD_SQL + """)
SELECT start_station_id, end_station_id, sum(duration) AS duration_in_seconds,
  sum(2 * 6371008.771 * asin(sqrt(pow(sin(radians(CAST(end_latitude AS DOUBLE) - CAST(start_latitude AS DOUBLE)) / 2), 2)
    + cos(radians(CAST(start_latitude AS DOUBLE))) * cos(radians(CAST(end_latitude AS DOUBLE)))
    * pow(sin(radians(CAST(end_longitude AS DOUBLE) - CAST(start_longitude AS DOUBLE)) / 2), 2)))) AS distance_in_meters
FROM legs GROUP BY 1, 2"""

SEGMENT_TRAFFIC_SQL = STATION_PAIR_COUNTS_SQL.replace(
    f"\nSELECT start_station_id, end_station_id, count(*) AS count FROM trips WHERE {SINCE} GROUP BY 1, 2",
    f""",
od AS (SELECT start_station_id, end_station_id, count(*) AS count FROM trips WHERE {SINCE} GROUP BY 1, 2),
legs AS ({ROUTE_LEGS_LOAD_SQL})
SELECT l.start_latitude, l.start_longitude, l.end_latitude, l.end_longitude, sum(od.count) AS total
FROM od JOIN legs l USING (start_station_id, end_station_id)
WHERE od.start_station_id <> od.end_station_id
GROUP BY 1, 2, 3, 4""",
)

OFFICIAL_STATION_LOAD_SQL = """
SELECT id AS normalized_id, name, latitude, longitude, 'website' AS data_source FROM station_list"""


def _inference(distinct: bool) -> str:
    pool = "UNION" if distinct else "UNION ALL"
    return TRIPS_SQL + f""",
recs AS (
  SELECT start_station_id AS id, start_station_name AS name, start_latitude AS lat, start_longitude AS lon FROM trips
  {pool}
  SELECT end_station_id, end_station_name, end_latitude, end_longitude FROM trips
),
unlisted AS (SELECT * FROM recs WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM station_list)),
counted AS (
  SELECT id, name, CAST(round(lat, 4) AS DOUBLE) AS latitude, CAST(round(lon, 4) AS DOUBLE) AS longitude,
         count(*) AS n
  FROM unlisted GROUP BY 1, 2, 3, 4
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY n DESC, name ASC NULLS LAST,
                               latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS rn
  FROM counted
)
SELECT id AS normalized_id, name, latitude, longitude, 'trips_data' AS data_source FROM ranked WHERE rn = 1"""


STATION_INFERENCE_SQL = _inference(True)
STATION_INFERENCE_TRIP_WEIGHTED_SQL = _inference(False)

STATION_UPSERT_SQL = STATION_INFERENCE_SQL.replace(
    "SELECT id AS normalized_id, name, latitude, longitude, 'trips_data' AS data_source FROM ranked WHERE rn = 1",
    """, inferred AS (
  SELECT id AS normalized_id, name, latitude, longitude, 'trips_data' AS data_source FROM ranked WHERE rn = 1)
SELECT * FROM inferred
UNION ALL
SELECT id, name, latitude, longitude, 'website' FROM station_list
WHERE id NOT IN (SELECT normalized_id FROM inferred)""",
)

_RIDES = TRIPS_SQL + f""",
expected AS ({EXPECTED_DURATIONS_SQL.replace(chr(10) + "WITH legs AS (", "SELECT * FROM (WITH legs AS (", 1)})),
rides AS (
  SELECT t.id AS trip_id,
    CASE WHEN gender = 1 THEN 'male' WHEN gender = 2 THEN 'female' ELSE 'unknown' END AS gender,
    CAST(year(start_time) - birth_year AS INTEGER) AS age, user_type, trip_duration,
    e.duration_in_seconds AS expected_duration, e.distance_in_meters
  FROM trips t JOIN expected e USING (start_station_id, end_station_id)
  WHERE trip_duration < 5400 AND e.duration_in_seconds > 120 AND {RUSH}
    AND CAST(start_time AS DATE) NOT IN {HOLIDAYS_SQL}
),
speeds AS (
  SELECT *, trip_duration - expected_duration AS difference,
    distance_in_meters / 1609.344 AS distance_in_miles,
    CASE WHEN trip_duration <> 0 THEN distance_in_meters / 1609.344 / (trip_duration / 3600) END AS trip_mph,
    CASE WHEN expected_duration <> 0 THEN distance_in_meters / 1609.344 / (expected_duration / 3600) END AS expected_mph
  FROM rides
)
"""

RUSH_HOUR_RIDES_SQL = _RIDES + "SELECT * FROM rides"

SPEED_QUANTILES_SQL = _RIDES + """
SELECT unnest([0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]::DOUBLE[]) AS prob,
       unnest(quantile_cont(trip_mph, [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99])) AS trip_mph
FROM speeds WHERE trip_mph IS NOT NULL"""

SPEED_BY_USER_TYPE_SQL = _RIDES + """,
bucketed AS (
  SELECT *, CASE WHEN distance_in_miles >= 0 AND distance_in_miles < 1 THEN '<1 mile'
                 WHEN distance_in_miles >= 1 AND distance_in_miles < 1.5 THEN '1–1.5 miles'
                 WHEN distance_in_miles >= 1.5 AND distance_in_miles < 2 THEN '1.5–2 miles'
                 WHEN distance_in_miles >= 2 AND distance_in_miles < 20 THEN '≥2 miles' END AS distance_bucket
  FROM speeds WHERE trip_mph > 4 AND trip_mph < 35
)
SELECT distance_bucket, user_type, avg(difference) AS mean_diff, stddev_samp(difference) AS sd_diff,
       avg(trip_mph) AS mean_mph, stddev_samp(trip_mph) AS sd_mph, count(*) AS count
FROM bucketed GROUP BY 1, 2"""


_BUCKETS = """,
bucketed AS (
  SELECT *,
    CASE WHEN expected_duration >= 0 AND expected_duration < 300 THEN 'Expected <5 minutes'
         WHEN expected_duration >= 300 AND expected_duration < 600 THEN 'Expected 5–10 minutes'
         WHEN expected_duration >= 600 AND expected_duration < 900 THEN 'Expected 10–15 minutes'
         WHEN expected_duration >= 900 AND expected_duration < 1200 THEN 'Expected 15–20 minutes'
         WHEN expected_duration >= 1200 AND expected_duration < 4500 THEN 'Expected ≥20 minutes' END AS expected_bucket,
    CASE WHEN age >= 0 AND age < 22 THEN '[0,22)' WHEN age >= 22 AND age < 25 THEN '[22,25)'
         WHEN age >= 25 AND age < 30 THEN '[25,30)' WHEN age >= 30 AND age < 35 THEN '[30,35)'
         WHEN age >= 35 AND age < 40 THEN '[35,40)' WHEN age >= 40 AND age < 45 THEN '[40,45)'
         WHEN age >= 45 AND age < 50 THEN '[45,50)' WHEN age >= 50 AND age < 60 THEN '[50,60)'
         WHEN age >= 60 AND age < 100 THEN '[60,100)' END AS age_bucket,
    CASE WHEN distance_in_miles >= 0 AND distance_in_miles < 1 THEN '<1 mile'
         WHEN distance_in_miles >= 1 AND distance_in_miles < 1.5 THEN '1–1.5 miles'
         WHEN distance_in_miles >= 1.5 AND distance_in_miles < 2 THEN '1.5–2 miles'
         WHEN distance_in_miles >= 2 AND distance_in_miles < 20 THEN '≥2 miles' END AS distance_bucket
  FROM speeds
),
known AS (
  SELECT * FROM bucketed
  WHERE trip_mph > 4 AND trip_mph < 35 AND user_type = 'Subscriber' AND gender <> 'unknown'
    AND age IS NOT NULL AND age <= 95
)
"""

RIDE_SPEEDS_SQL = _RIDES + _BUCKETS + "SELECT * FROM bucketed"

DELAY_BY_AGE_SQL = _RIDES + _BUCKETS + """
SELECT age, gender, count(*) AS count, avg(difference) AS mean_diff
FROM known WHERE distance_in_miles >= 1 AND distance_in_miles < 1.5
GROUP BY 1, 2 HAVING count(*) > 1000"""

SPEED_BY_DISTANCE_SQL = _RIDES + _BUCKETS + """
SELECT round_even(distance_in_miles, 1) AS granular_distance_bucket, gender, count(*) AS count,
       avg(distance_in_miles) AS mean_distance, avg(difference) AS mean_diff, avg(trip_mph) AS mean_mph
FROM known WHERE age BETWEEN 25 AND 35
GROUP BY 1, 2 HAVING count(*) > 1000"""

SPEED_BY_COHORT_SQL = _RIDES + _BUCKETS + """
SELECT distance_bucket, gender, age_bucket, avg(difference) AS mean_diff, median(difference) AS median_diff,
       stddev_samp(difference) AS sd_diff, avg(trip_mph) AS mean_mph, median(trip_mph) AS median_mph,
       stddev_samp(trip_mph) AS sd_mph, count(*) AS count, avg(expected_duration) AS mean_expected,
       avg(age) AS mean_age
FROM known GROUP BY 1, 2, 3 HAVING count(*) > 1000"""

UNIQUE_FRACTION_BY_DEMOGRAPHIC_SQL = _CLASSES + """,
h AS (SELECT gender, age, count(*) AS c FROM subs GROUP BY date_trunc('hour', start_time), start_station_id, gender, age)
SELECT CASE WHEN gender = 2 THEN 'female' ELSE 'male' END AS gender, age,
       CAST(count_if(c = 1) AS DOUBLE) / sum(c) AS uniq_frac, sum(c) AS total
FROM h WHERE age BETWEEN 16 AND 80 GROUP BY 1, 2 HAVING sum(c) > 5000"""

DAILY_TRIPS_WEATHER_SQL = ROLLING_ACTIVE_STATIONS_SQL.replace(
    "SELECT days.date, count(DISTINCT p.station_id) AS stations",
    "SELECT days.date, count(DISTINCT p.station_id) AS stations_in_service",
).replace("\nGROUP BY days.date", "\nGROUP BY days.date")
DAILY_TRIPS_WEATHER_SQL = (
    DAILY_TRIPS_WEATHER_SQL.replace(
        "\nSELECT days.date, count(DISTINCT p.station_id) AS stations_in_service",
        ",\nactive AS (SELECT days.date, count(DISTINCT p.station_id) AS stations_in_service",
    )
    + f"""),
daily AS (SELECT CAST(start_time AS DATE) AS date, count(*) AS trips FROM trips GROUP BY 1),
weather AS ({WEATHER_LOAD_SQL})
SELECT d.date, d.trips, w.precipitation, w.snow_depth, w.snowfall, w.max_temperature, w.min_temperature,
       w.average_wind_speed, CAST(dayofweek(d.date) AS INTEGER) AS dow, CAST(year(d.date) AS INTEGER) AS year,
       CAST(month(d.date) AS INTEGER) AS month, d.date IN {HOLIDAYS_SQL} AS holiday,
       dayofweek(d.date) BETWEEN 1 AND 5 AS weekday,
       dayofweek(d.date) BETWEEN 1 AND 5 AND d.date NOT IN {HOLIDAYS_SQL} AS weekday_non_holiday,
       a.stations_in_service
FROM daily d JOIN weather w USING (date) LEFT JOIN active a USING (date)"""
)

_DAILY = DAILY_TRIPS_WEATHER_SQL.replace(
    "\nSELECT d.date, d.trips, w.precipitation",
    ",\ndtw AS (SELECT d.date, d.trips, w.precipitation",
) + ")\n"

TRAILING_DAILY_TRIPS_SQL = _DAILY + """
SELECT date, strftime(date, '%a') AS dow, trips,
       CASE WHEN count(*) OVER w = 28 THEN sum(trips) OVER w END AS monthly
FROM dtw WINDOW w AS (ORDER BY date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)"""

DOW_AVERAGE_TRIPS_SQL = _DAILY + """
SELECT strftime(date, '%a') AS dow, avg(trips) AS avg FROM dtw WHERE date >= DATE '2015-09-01' GROUP BY 1"""

STATION_FEED_EXPORT_SQL = """
WITH s AS (
  SELECT snapshot_time, unnest(from_json(json_extract(response, '$.data.supply.stations'),
         '[{"siteId": "VARCHAR", "stationName": "VARCHAR", "location": {"lat": "DOUBLE", "lng": "DOUBLE"}}]')) AS st
  FROM station_feed
)
SELECT snapshot_time,
       CASE WHEN regexp_matches(st.siteId, '^\\d+\\.\\d$') THEN st.siteId || '0' ELSE st.siteId END AS id,
       st.stationName AS name, st.location.lat AS latitude, st.location.lng AS longitude
FROM s"""


ROUTE_REQUESTS_SQL = STATION_INFERENCE_SQL.replace(
    "SELECT id AS normalized_id, name, latitude, longitude, 'trips_data' AS data_source FROM ranked WHERE rn = 1",
    """, inferred AS (
  SELECT id AS normalized_id, name, latitude, longitude FROM ranked WHERE rn = 1),
stations_all AS (
  SELECT * FROM inferred
  UNION ALL
  SELECT id, name, latitude, longitude FROM station_list WHERE id NOT IN (SELECT normalized_id FROM inferred)),
st AS (SELECT * FROM stations_all WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (SELECT DISTINCT start_station_id, end_station_id FROM trips)
SELECT p.start_station_id, p.end_station_id,
       CAST(a.latitude AS VARCHAR) || ',' || CAST(a.longitude AS VARCHAR) AS origin,
       CAST(b.latitude AS VARCHAR) || ',' || CAST(b.longitude AS VARCHAR) AS destination,
       'bicycling' AS mode
FROM pairs p JOIN st a ON a.normalized_id = p.start_station_id JOIN st b ON b.normalized_id = p.end_station_id""",
)


def _layer_edges(table: str, name: str) -> str:
    # Every polygon edge of a layer in degrees, with part and ring positions (ring 1 is the outline).
    lon, lat = NY_LONG_ISLAND_FT.to_lonlat_sql("pt.x", "pt.y")
    return f"""
{name}_parts AS (SELECT gid, generate_subscripts(geom, 1) AS p, unnest(geom) AS part FROM {table}),
{name}_rings AS (SELECT gid, p, generate_subscripts(part, 1) AS r, unnest(part) AS ring FROM {name}_parts),
{name}_verts AS (SELECT gid, p, r, generate_subscripts(ring, 1) AS v, unnest(ring) AS pt FROM {name}_rings),
{name}_proj AS (SELECT gid, p, r, v, {lon} AS lon, {lat} AS lat FROM {name}_verts),
{name}_edges AS (
  SELECT a.gid, a.p, a.r, a.lon AS x1, a.lat AS y1, b.lon AS x2, b.lat AS y2
  FROM {name}_proj a JOIN {name}_proj b ON a.gid = b.gid AND a.p = b.p AND a.r = b.r AND b.v = a.v + 1),
{name}_tests AS (
  SELECT s.normalized_id, e.gid, e.p, e.r,
    sum(CASE WHEN (e.y1 > s.latitude) <> (e.y2 > s.latitude)
              AND s.longitude < (e.x2 - e.x1) * (s.latitude - e.y1) / (e.y2 - e.y1) + e.x1 THEN 1 ELSE 0 END) % 2 = 1 AS inside,
    bool_or((e.x2 - e.x1) * (s.latitude - e.y1) - (e.y2 - e.y1) * (s.longitude - e.x1) = 0
            AND s.longitude BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
            AND s.latitude BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS touches
  FROM located s, {name}_edges e GROUP BY 1, 2, 3, 4),
{name}_parts_in AS (
  SELECT normalized_id, gid, p,
    bool_or(r = 1 AND inside AND NOT touches) AND NOT bool_or(r > 1 AND (inside OR touches)) AS ok
  FROM {name}_tests GROUP BY 1, 2, 3),
{name}_of AS (SELECT normalized_id, min(gid) AS gid FROM {name}_parts_in WHERE ok GROUP BY 1)"""


STATIONS_SQL = STATION_INFERENCE_SQL.replace(
    "SELECT id AS normalized_id, name, latitude, longitude, 'trips_data' AS data_source FROM ranked WHERE rn = 1",
    """, inferred AS (
  SELECT id AS normalized_id, name, latitude, longitude, 'trips_data' AS data_source FROM ranked WHERE rn = 1),
merged AS (
  SELECT * FROM inferred
  UNION ALL
  SELECT id, name, latitude, longitude, 'website' FROM station_list WHERE id NOT IN (SELECT normalized_id FROM inferred)),
located AS (SELECT * FROM merged WHERE latitude IS NOT NULL AND longitude IS NOT NULL),"""
    + _layer_edges("census_tracts", "tract") + ","
    + _layer_edges("taxi_zones", "zone") + """,
stations AS (
  SELECT m.normalized_id, m.name, m.latitude, m.longitude, m.data_source,
    t.gid AS nyct2010_gid, ct.boroname, ct.ntacode, ct.ntaname, z.gid AS taxi_zone_gid, tz.zone AS taxi_zone_name,
    CASE WHEN m.longitude IS NOT NULL AND m.latitude IS NOT NULL
         THEN {'lon': m.longitude, 'lat': m.latitude} END AS geom
  FROM merged m
  LEFT JOIN tract_of t USING (normalized_id) LEFT JOIN census_tracts ct ON ct.gid = t.gid
  LEFT JOIN zone_of z USING (normalized_id) LEFT JOIN taxi_zones tz ON tz.gid = z.gid)
""",
)

STATION_ZONE_TAGGING_SQL = STATIONS_SQL + "SELECT * FROM stations"

ANONYMOUS_TRIP_RELEASE_SQL = STATIONS_SQL + """,
once AS (SELECT DISTINCT * EXCLUDE (id) FROM trips),
r0 AS (
  SELECT row_number() OVER () AS k, start_time AS t, start_station_id AS id, ntaname, boroname, user_type, gender,
         year(start_time) - birth_year AS age, 10 * floor((year(start_time) - birth_year) / 10) AS tens
  FROM once LEFT JOIN stations ON start_station_id = normalized_id
),
r1 AS (SELECT *, count(*) OVER (PARTITION BY date_trunc('hour', t), id, user_type, gender, age) AS n FROM r0),
r2 AS (SELECT * EXCLUDE (n), count(*) OVER (PARTITION BY date_trunc('day', t), id, user_type, gender, age) AS n FROM r1 WHERE n < 5),
r3 AS (SELECT * EXCLUDE (n), count(*) OVER (PARTITION BY date_trunc('month', t), ntaname, user_type, gender, tens) AS n FROM r2 WHERE n < 5),
r4 AS (SELECT * EXCLUDE (n), count(*) OVER (PARTITION BY date_trunc('year', t), boroname, user_type, gender, tens) AS n FROM r3 WHERE n < 5)
SELECT 1 AS level, CAST(date_trunc('hour', t) AS TIMESTAMP) AS period, id AS place, user_type, gender, age, count(*) AS trips
FROM r1 WHERE n >= 5 GROUP BY ALL
UNION ALL SELECT 2, CAST(date_trunc('day', t) AS TIMESTAMP), id, user_type, gender, age, count(*) FROM r2 WHERE n >= 5 GROUP BY ALL
UNION ALL SELECT 3, CAST(date_trunc('month', t) AS TIMESTAMP), ntaname, user_type, gender, tens, count(*) FROM r3 WHERE n >= 5 GROUP BY ALL
UNION ALL SELECT 4, CAST(date_trunc('year', t) AS TIMESTAMP), boroname, user_type, gender, tens, count(*) FROM r4 WHERE n >= 5 GROUP BY ALL"""

STATIONS_USED_SQL = STATIONS_SQL + f"""
SELECT normalized_id AS id, latitude, longitude, name, boroname, ntaname FROM stations
WHERE normalized_id IN (SELECT start_station_id FROM trips WHERE {SINCE})
   OR normalized_id IN (SELECT end_station_id FROM trips WHERE {SINCE})"""

_PAIRS = f"""od AS (SELECT start_station_id, end_station_id, count(*) AS count FROM trips WHERE {{cond}} GROUP BY 1, 2)"""

RANKED_STATION_PAIRS_SQL = STATIONS_SQL + ", " + _PAIRS.format(cond=SINCE) + """
SELECT od.start_station_id, od.end_station_id, od.count, a.name AS start_name, b.name AS end_name,
       a.ntaname AS start_ntaname, b.ntaname AS end_ntaname
FROM od JOIN stations a ON a.normalized_id = od.start_station_id JOIN stations b ON b.normalized_id = od.end_station_id"""

RANKED_RUSH_HOUR_PAIRS_SQL = STATIONS_SQL + ", " + _PAIRS.format(cond=f"{SINCE} AND {RUSH}") + """
SELECT od.start_station_id, od.end_station_id, od.count, a.name AS start_name, b.name AS end_name,
       a.ntaname AS start_ntaname, b.ntaname AS end_ntaname
FROM od JOIN stations a ON a.normalized_id = od.start_station_id JOIN stations b ON b.normalized_id = od.end_station_id"""

NEIGHBOURHOOD_FLOWS_SQL = STATIONS_SQL + ", " + _PAIRS.format(cond=SINCE) + """
SELECT a.ntaname AS start_ntaname, b.ntaname AS end_ntaname, sum(od.count) AS total
FROM od JOIN stations a ON a.normalized_id = od.start_station_id JOIN stations b ON b.normalized_id = od.end_station_id
GROUP BY 1, 2"""

BOROUGH_HOURLY_FLOWS_SQL = STATIONS_SQL + f""",
hourly AS (
  SELECT CAST(start_time AS DATE) AS date, hour(start_time) AS hour, start_station_id, end_station_id, count(*) AS trips
  FROM trips WHERE {SINCE} AND dayofweek(start_time) BETWEEN 1 AND 5 GROUP BY 1, 2, 3, 4),
classed AS (
  SELECT h.*, CASE WHEN a.boroname = 'Manhattan' THEN 'Manhattan' ELSE 'Outer Boroughs' END AS start_boro,
         CASE WHEN b.boroname = 'Manhattan' THEN 'Manhattan' ELSE 'Outer Boroughs' END AS end_boro
  FROM hourly h JOIN stations a ON a.normalized_id = h.start_station_id JOIN stations b ON b.normalized_id = h.end_station_id)
SELECT CAST(hour AS INTEGER) AS hour, start_boro, end_boro, sum(trips) AS total, count(DISTINCT date) AS number_of_days,
       sum(trips) / count(DISTINCT date) AS avg, start_boro || ' to ' || end_boro AS name
FROM classed GROUP BY 1, 2, 3"""

_DROPS_WITH_STATIONS = STATIONS_SQL + """,
seq AS (
  SELECT id, bike_id, start_time, stop_time, end_station_id,
    lead(start_station_id) OVER (PARTITION BY bike_id ORDER BY start_time, id) AS next_start_station_id
  FROM trips WHERE bike_id IS NOT NULL),
drops AS (SELECT * FROM seq WHERE next_start_station_id IS NOT NULL),
tagged AS (SELECT d.*, s.ntaname FROM drops d JOIN stations s ON s.normalized_id = d.end_station_id)
"""

NEIGHBOURHOOD_TRANSFER_RATE_SQL = _DROPS_WITH_STATIONS + f"""
SELECT ntaname, CAST({_MOVED} AS DOUBLE) / count(*) AS frac, count(*) AS total FROM tagged GROUP BY 1"""

NEIGHBOURHOOD_HOUR_TRANSFER_RATE_SQL = _DROPS_WITH_STATIONS + f"""
SELECT ntaname, CAST(hour(stop_time) AS INTEGER) AS hour, CAST({_MOVED} AS DOUBLE) / count(*) AS frac, count(*) AS total
FROM tagged GROUP BY 1, 2 HAVING count(*) > 1000"""


def _layer_load(table: str, attrs: str) -> str:
    lon, lat = NY_LONG_ISLAND_FT.to_lonlat_sql("pt.x", "pt.y")
    return f"""
WITH projected AS (
  SELECT gid, list_transform(geom, lambda part: list_transform(part, lambda ring: list_transform(ring, lambda pt:
         {{'lon': {lon}, 'lat': {lat}}}))) AS geom
  FROM {table}),
flat AS (SELECT gid, unnest(flatten(flatten(geom))) AS v FROM projected),
box AS (SELECT gid, min(v.lon) AS min_lon, min(v.lat) AS min_lat, max(v.lon) AS max_lon, max(v.lat) AS max_lat FROM flat GROUP BY gid)
SELECT {attrs}, p.geom, b.min_lon, b.min_lat, b.max_lon, b.max_lat
FROM {table} t JOIN projected p USING (gid) JOIN box b USING (gid)"""


TRACT_LAYER_LOAD_SQL = _layer_load(
    "census_tracts",
    "t.gid, t.ctlabel, t.borocode, t.boroname, t.ct2010, t.boroct2010, t.cdeligibil, t.ntacode, t.ntaname, t.puma, t.shape_leng, t.shape_area",
)
TAXI_ZONE_LAYER_LOAD_SQL = _layer_load(
    "taxi_zones", "t.gid, t.objectid, t.shape_leng, t.shape_area, t.zone, t.locationid, t.borough"
)

ZONE_VERTICES_SQL = "WITH " + _layer_edges("census_tracts", "tract").split("tract_edges AS")[0].rstrip().rstrip(",") + """
SELECT v.gid, CAST(v.p AS INTEGER) AS part, CAST(v.r AS INTEGER) AS ring, CAST(v.v AS INTEGER) AS vertex, v.lon, v.lat,
       t.boroname, t.boroct2010, t.ntacode, t.ntaname
FROM tract_proj v JOIN census_tracts t USING (gid)"""

STATION_DAILY_WEATHER_SQL = STATIONS_SQL + f""",
weather AS ({WEATHER_LOAD_SQL}),
per_station AS (SELECT CAST(start_time AS DATE) AS date, start_station_id AS station_id, count(*) AS trips FROM trips GROUP BY 1, 2)
SELECT d.date, d.station_id, d.trips, w.precipitation, w.snow_depth, w.snowfall, w.max_temperature, w.min_temperature,
       w.average_wind_speed, CAST(dayofweek(d.date) AS INTEGER) AS dow, CAST(year(d.date) AS INTEGER) AS year,
       CAST(month(d.date) AS INTEGER) AS month, d.date IN {HOLIDAYS_SQL} AS holiday,
       s.name, s.ntaname, s.boroname, s.nyct2010_gid
FROM per_station d JOIN weather w USING (date) JOIN stations s ON s.normalized_id = d.station_id"""


TRIP_QUARANTINE_SQL = "WITH " + TRIP_LINES_SQL + """
SELECT source_file, line_number, concat_ws(',',
    CASE WHEN t_dur IS NOT NULL AND trip_duration IS NULL THEN 'trip_duration' END,
    CASE WHEN t_start IS NOT NULL AND start_time IS NULL THEN 'start_time' END,
    CASE WHEN t_stop IS NOT NULL AND stop_time IS NULL THEN 'stop_time' END,
    CASE WHEN t_slat IS NOT NULL AND slat IS NULL THEN 'start_station_latitude' END,
    CASE WHEN t_slon IS NOT NULL AND slon IS NULL THEN 'start_station_longitude' END,
    CASE WHEN t_elat IS NOT NULL AND elat IS NULL THEN 'end_station_latitude' END,
    CASE WHEN t_elon IS NOT NULL AND elon IS NULL THEN 'end_station_longitude' END,
    CASE WHEN t_bike IS NOT NULL AND bike_id IS NULL THEN 'bike_id' END,
    CASE WHEN t_by IS NOT NULL AND birth_year IS NULL THEN 'birth_year' END,
    CASE WHEN t_g IS NOT NULL AND gender IS NULL THEN 'gender' END) AS failed_fields
FROM flagged WHERE bad"""

ROUTE_LEGS_REPEATS_SQL = """
SELECT start_station_id, end_station_id, number, count(*) AS copies, list(id ORDER BY id) AS ids, min(id) AS kept_id
FROM route_legs GROUP BY 1, 2, 3 HAVING count(*) > 1"""


DIRECTIONS_TO_ROUTE_LEGS_SQL = """
WITH latest AS (
  SELECT start_station_id, end_station_id, arg_max(response, fetched_at) AS response
  FROM directions GROUP BY 1, 2),
parsed AS (
  SELECT start_station_id, end_station_id,
         from_json(json_extract(response, '$.routes[0].legs[0].steps'),
                   '[{"polyline": {"points": "VARCHAR"}, "duration": {"value": "DOUBLE"}}]') AS st
  FROM latest),
steps AS (
  SELECT start_station_id, end_station_id, generate_subscripts(st, 1) AS si, unnest(st) AS step
  FROM parsed WHERE st IS NOT NULL),
toks AS (
  SELECT start_station_id, end_station_id, si, step.duration.value AS dur,
         regexp_extract_all(step.polyline.points, '([_-~]*[?-^])', 1) AS tl
  FROM steps),
tokens AS (
  SELECT start_station_id, end_station_id, si, dur, generate_subscripts(tl, 1) AS ti, unnest(tl) AS tok FROM toks),
vals AS (
  SELECT *, list_reduce(
           list_transform(range(length(tok))::BIGINT[],
                          lambda k: ((ascii(substr(tok, (k + 1)::INTEGER, 1)) - 63) & 31)::BIGINT << (5 * k)::INTEGER),
           lambda a, b: a | b) AS raw
  FROM tokens),
deltas AS (
  SELECT start_station_id, end_station_id, si, dur, ti,
         CASE WHEN raw & 1 = 1 THEN -(raw >> 1) - 1 ELSE raw >> 1 END AS d
  FROM vals),
coords AS (
  SELECT start_station_id, end_station_id, si, dur, ti, (ti + 1) // 2 AS j, ti % 2 = 1 AS is_lat,
         sum(d) OVER (PARTITION BY start_station_id, end_station_id, si, ti % 2 ORDER BY ti) / 1e5 AS val
  FROM deltas),
pts AS (
  SELECT start_station_id, end_station_id, si, any_value(dur) AS dur, j,
         max(CASE WHEN is_lat THEN val END) AS lat, max(CASE WHEN NOT is_lat THEN val END) AS lon
  FROM coords GROUP BY 1, 2, 3, 5
  HAVING count(*) = 2),
segs AS (
  SELECT a.start_station_id, a.end_station_id, a.si, a.j, a.dur, a.lat AS lat1, a.lon AS lon1, b.lat AS lat2, b.lon AS lon2,
    2 * 6371008.771 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))) AS len
  FROM pts a JOIN pts b ON a.start_station_id = b.start_station_id AND a.end_station_id = b.end_station_id
                       AND a.si = b.si AND b.j = a.j + 1),
shared AS (
  SELECT *, sum(len) OVER (PARTITION BY start_station_id, end_station_id, si) AS total,
            count(*) OVER (PARTITION BY start_station_id, end_station_id, si) AS n
  FROM segs)
SELECT start_station_id, end_station_id,
       CAST(row_number() OVER (PARTITION BY start_station_id, end_station_id ORDER BY si, j) AS INTEGER) AS number,
       CAST(lat1 AS DECIMAL(9,6)) AS start_latitude, CAST(lon1 AS DECIMAL(9,6)) AS start_longitude,
       CAST(lat2 AS DECIMAL(9,6)) AS end_latitude, CAST(lon2 AS DECIMAL(9,6)) AS end_longitude,
       CASE WHEN total > 0 THEN dur * len / total ELSE dur / n END AS duration
FROM shared"""


ROUTE_LEGS_WITH_DIRECTIONS_SQL = f"""
WITH legs AS ({ROUTE_LEGS_LOAD_SQL}),
segs AS ({DIRECTIONS_TO_ROUTE_LEGS_SQL}),
base AS (SELECT coalesce(max(id), 0) AS max_id, coalesce(max(station_direction_id), 0) AS max_dir FROM legs),
pairs AS (
  SELECT start_station_id, end_station_id, count(*) AS n,
         row_number() OVER (ORDER BY start_station_id, end_station_id) AS pair_no
  FROM segs GROUP BY 1, 2),
cum AS (
  SELECT *, coalesce(sum(n) OVER (ORDER BY start_station_id, end_station_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM pairs)
SELECT id, station_direction_id, start_station_id, end_station_id, number,
       start_latitude, start_longitude, end_latitude, end_longitude, duration
FROM legs
UNION ALL
SELECT CAST(base.max_id + cum.before + s.number AS BIGINT), CAST(base.max_dir + cum.pair_no AS INTEGER),
       s.start_station_id, s.end_station_id, s.number,
       s.start_latitude, s.start_longitude, s.end_latitude, s.end_longitude, s.duration
FROM segs s JOIN cum USING (start_station_id, end_station_id), base"""


def queries() -> dict[str, str]:
    """SQL statement by query name."""
    return {
    }
