"""Whole jobs: build the stations table, build every analysis table, refresh monthly.

Jobs write their tables as Parquet under a destination folder and read them
back for the next stage, so each stage starts from stored data (short
lineage, restartable after executor loss) and trips are parsed once. Each
job returns a small summary DataFrame: one row per table written, with its
row count.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.calendar import ANALYSIS_SINCE
from spokewise.functions.quantiles import approx_quantiles, exact_quantiles
from spokewise.operators import delay_model, demand, fleet, privacy, routes, speed, stations
from spokewise.operators import weather_model as wm
from spokewise.sources import routes as route_src
from spokewise.sources import stations as station_src
from spokewise.sources import trips as trip_src
from spokewise.sources import weather as weather_src
from spokewise.sources import zones as zone_src
from spokewise.sources.snapshots import publish
from spokewise.sources.tables import path_exists, read_table, scratch_dir
from spokewise.streaming.ingest import ingest_new_files, read_loaded

ROLLING = ("2013-08-01", "2015-12-31", 28)


def _store(spark: SparkSession, df: DataFrame, dest: str, name: str, written: list) -> DataFrame:
    path = f"{dest}/{name}"
    df.write.mode("overwrite").parquet(path)
    out = spark.read.parquet(path)
    written.append(name)
    return out


def _together(*steps: Callable[[list], None]) -> list:
    """Run steps that don't need each other at the same time; returns the tables they wrote, in the order of the steps.

    Most tables are small, so one job alone leaves most cores idle.
    """
    written = [[] for _ in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        for done in [pool.submit(inheritable_thread_target(step), names) for step, names in zip(steps, written)]:
            done.result()
    return [name for names in written for name in names]


def _summary(spark: SparkSession, dest: str, written: list) -> DataFrame:
    def rows(name: str) -> tuple[str, int]:
        return name, spark.read.parquet(f"{dest}/{name}").count()

    with ThreadPoolExecutor(8) as pool:
        counts = list(pool.map(inheritable_thread_target(rows), written))
    return spark.createDataFrame(counts, "table string, rows bigint")


def build_station_registry(
    spark: SparkSession, trips: DataFrame, tables_dir: str, dest: str, written: list | None = None
) -> DataFrame:
    """Official list, inferred stations, upsert, zone tagging; writes layers and stations."""
    written = [] if written is None else written
    tracts = _store(spark, zone_src.reproject_layer(read_table(spark, tables_dir, "census_tracts")), dest, "tracts", written)
    zones = _store(spark, zone_src.reproject_layer(read_table(spark, tables_dir, "taxi_zones")), dest, "taxi_zones", written)
    official = station_src.official_station_load(read_table(spark, tables_dir, "station_list"))
    merged = stations.upsert_stations(official, stations.infer_stations(trips, official))
    merged = _store(spark, merged, dest, "stations_merged", written)
    if path_exists(spark, f"{tables_dir}/station_feed.parquet"):
        feed = _store(spark, station_src.flatten_station_feed(read_table(spark, tables_dir, "station_feed")), dest, "station_feed_stations", written)
        station_src.export_station_lists(feed, f"{dest}/station_lists_csv")
    _store(spark, stations.station_crosswalk(merged), dest, "station_id_crosswalk", written)
    return _store(spark, stations.tag_station_zones(merged, tracts, zones), dest, "stations", written)


def build_analysis_tables(
    spark: SparkSession, trips: DataFrame, st: DataFrame, tables_dir: str, dest: str, written: list
) -> None:
    """Every derived analysis table, in dependency order; groups of tables that don't need each other are built at the same time."""
    weather = _store(spark, weather_src.weather_load(read_table(spark, tables_dir, "weather_daily")), dest, "weather", written)
    raw_legs = read_table(spark, tables_dir, "route_legs")
    legs = _store(spark, route_src.route_legs_load(raw_legs), dest, "route_legs", written)
    _store(spark, route_src.repeated_route_legs(raw_legs), dest, "route_legs_repeats", written)
    if path_exists(spark, f"{tables_dir}/directions.parquet"):
        fetched = _store(spark, route_src.directions_to_legs(read_table(spark, tables_dir, "directions")), dest, "directions_legs", written)
        _store(spark, route_src.append_route_legs(legs, fetched), dest, "route_legs_with_directions", written)

    def flows(written: list) -> None:
        od = _store(spark, demand.pair_counts(trips, ANALYSIS_SINCE), dest, "station_pair_counts", written)
        rush = _store(spark, demand.pair_counts(trips, ANALYSIS_SINCE, rush_hour=True), dest, "rush_hour_pair_counts", written)
        _store(spark, demand.ranked_pairs(od, st), dest, "ranked_station_pairs", written)
        _store(spark, demand.ranked_pairs(rush, st), dest, "ranked_rush_hour_pairs", written)
        _store(spark, demand.neighbourhood_flows(od, st), dest, "neighbourhood_flows", written)
        hourly = _store(spark, demand.weekday_hourly_pair_counts(trips, ANALYSIS_SINCE), dest, "weekday_hourly_pair_counts", written)
        boroughs = _store(spark, demand.borough_hourly_flows(hourly, st), dest, "borough_hourly_flows", written)
        _store(spark, demand.cross_borough_flows(boroughs), dest, "cross_borough_hourly_flows", written)
        _store(spark, demand.taxi_zone_travel_times(trips, st, read_table(spark, tables_dir, "taxi_zones")), dest, "taxi_zone_travel_times", written)
        _store(spark, demand.hourly_profile(trips, ANALYSIS_SINCE), dest, "hourly_profile", written)
        _store(spark, demand.stations_used(st, trips, ANALYSIS_SINCE), dest, "stations_used", written)
        _store(spark, routes.segment_traffic(od, legs), dest, "segment_traffic", written)

    def days(written: list) -> None:
        presence = _store(spark, fleet.daily_station_presence(trips), dest, "daily_station_presence", written)
        active = _store(spark, fleet.rolling_distinct(presence, "station_id", *ROLLING, "stations"), dest, "rolling_active_stations", written)
        bikes = _store(spark, fleet.daily_bike_presence(trips), dest, "daily_bike_presence", written)
        _store(spark, fleet.rolling_distinct(bikes, "bike_id", *ROLLING, "bikes"), dest, "rolling_active_bikes", written)
        daily = _store(spark, demand.daily_trips_weather(trips, weather, active), dest, "daily_trips_weather", written)
        weather_src.export_weather(daily, f"{dest}/daily_trips_weather_csv")
        _store(spark, demand.trailing_daily_trips(daily), dest, "trailing_daily_trips", written)
        _store(spark, demand.dow_average_trips(daily, ANALYSIS_SINCE), dest, "dow_average_trips", written)

        model = wm.fit_weather_model(daily)
        _store(spark, model.coefficients(spark), dest, "weather_model_fit", written)
        _store(spark, model.summary(spark), dest, "weather_model_summary", written)
        scores = _store(spark, wm.score_weather(daily, model.theta), dest, "weather_model_scores", written)
        bands = {name: getattr(wm, name)(scores) for name in ("trips_by_temperature", "trips_by_precipitation", "trips_by_snow_depth")}
        bands = [_store(spark, df, dest, name, written) for name, df in bands.items()]
        _store(spark, wm.long_bands(*bands), dest, "weather_bands_long", written)
        _store(spark, wm.residual_histogram(scores), dest, "residual_histogram", written)
        trailing = _store(spark, wm.trailing_actual_vs_predicted(scores), dest, "trailing_actual_vs_predicted", written)
        _store(spark, wm.long_series(trailing), dest, "actual_vs_predicted_long", written)
        _store(spark, wm.temperature_response(spark, model.theta), dest, "temperature_response", written)

    def station_days(written: list) -> None:
        sdw = _store(spark, demand.station_daily_weather(trips, weather, st), dest, "station_daily_weather", written)
        _store(spark, wm.fit_station_weather_models(sdw), dest, "station_weather_model_fit", written)

    def drop_offs(written: list) -> None:
        drops = _store(spark, fleet.bike_next_trip(trips), dest, "bike_next_trip", written)
        stands = _store(spark, fleet.bike_next_trip(trips, ties=fleet.BY_STOP), dest, "bike_next_trip_by_stop", written)
        _store(spark, fleet.long_gaps(stands), dest, "bike_next_trip_gap", written)
        _store(spark, fleet.station_bike_stock(stands), dest, "station_bike_stock", written)
        by_station = _store(spark, fleet.station_transfers(drops), dest, "station_transfers", written)
        by_month = _store(spark, fleet.station_month_transfers(drops), dest, "station_month_transfers", written)
        by_hour = _store(spark, fleet.station_hour_transfers(drops), dest, "station_hour_transfers", written)
        _store(spark, fleet.transfer_rate(by_station), dest, "transfer_rate", written)
        _store(spark, fleet.neighbourhood_transfer_rate(by_station, st), dest, "neighbourhood_transfer_rate", written)
        _store(spark, fleet.neighbourhood_hour_transfer_rate(by_hour, st), dest, "neighbourhood_hour_transfer_rate", written)
        _store(spark, fleet.monthly_transfer_rate(by_month), dest, "monthly_transfer_rate", written)

    def rides(written: list) -> None:
        expected = _store(spark, routes.expected_durations(legs), dest, "expected_durations", written)
        speeds = _store(spark, speed.ride_speeds(speed.rush_hour_rides(trips, expected)), dest, "ride_speeds", written)
        _store(spark, exact_quantiles(speeds, "trip_mph").withColumnRenamed("value", "trip_mph"), dest, "speed_quantiles", written)
        _store(spark, approx_quantiles(speeds, "trip_mph").withColumnRenamed("value", "trip_mph"), dest, "speed_quantiles_approx", written)
        _store(spark, speed.speed_by_user_type(speeds), dest, "speed_by_user_type", written)
        known = _store(spark, speed.known_subscribers(speeds), dest, "known_subscriber_rides", written)
        _store(spark, speed.speed_by_cohort(known), dest, "speed_by_cohort", written)
        _store(spark, speed.delay_by_age(known), dest, "delay_by_age", written)
        _store(spark, speed.speed_by_distance(known), dest, "speed_by_distance", written)
        fit = _store(spark, delay_model.fit_delay_model(known), dest, "delay_model_fit", written)
        scored = _store(spark, delay_model.score_delay(known, fit), dest, "delay_model_scores", written)
        _store(spark, delay_model.delay_error_by(scored, "gender"), dest, "delay_error_by_gender", written)
        _store(spark, delay_model.delay_error_by(scored, "age"), dest, "delay_error_by_age", written)
        tenth = scored.withColumn("granular_distance_bucket", speed.tenth_of_mile(F.col("distance_in_miles")))
        _store(spark, delay_model.delay_error_by(tenth, "granular_distance_bucket"), dest, "delay_error_by_distance", written)

    def classes(written: list) -> None:
        hourly_classes = _store(spark, privacy.hourly_anonymity_classes(trips), dest, "hourly_anonymity_classes", written)
        daily_classes = _store(spark, privacy.daily_anonymity_classes(trips), dest, "daily_anonymity_classes", written)
        _store(spark, privacy.unique_trip_fraction(hourly_classes, daily_classes), dest, "unique_trip_fraction", written)
        _store(spark, privacy.unique_fraction_by_demographic(hourly_classes), dest, "unique_fraction_by_demographic", written)

    written += _together(station_days, flows, days, drop_offs, rides, classes)


def analysis_tables_job(spark: SparkSession, tables_dir: str, dest: str) -> DataFrame:
    """Ingest trips once, build stations, then every analysis table; returns the summary."""
    written: list = []
    parsed = trip_src.parsed_lines(read_table(spark, tables_dir, "legacy_rides"), read_table(spark, tables_dir, "modern_rides"), store=True)
    trip_src.write_trip_tables(parsed, dest)
    written += ["trips", "dockless_trips", "quarantine"]
    trips = spark.read.parquet(f"{dest}/trips").select(*trip_src.DOCKED_COLUMNS)
    st = build_station_registry(spark, trips, tables_dir, dest, written)
    build_analysis_tables(spark, trips, st, tables_dir, dest, written)
    return _summary(spark, dest, written)


def trip_files_job(spark: SparkSession, csv_root: str, dest: str) -> DataFrame:
    """Load raw trip CSV files under ``csv_root`` into the docked, dockless and quarantine tables."""
    from spokewise.sources.trip_files import read_trip_files

    legacy, modern = read_trip_files(spark, csv_root)
    trip_src.write_trip_tables(trip_src.parsed_lines(legacy, modern, store=True), dest)
    return _summary(spark, dest, ["trips", "dockless_trips", "quarantine"])


def analysis_tables_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole analysis job into a new folder under the session's checkpoint location."""
    return analysis_tables_job(spark, tables_dir, scratch_dir(spark, "analysis-tables"))


def monthly_refresh_job(
    spark: SparkSession, landing: dict[str, str], tables_dir: str, dest: str, max_files_per_trigger: int = 64
) -> DataFrame:
    """Load newly landed trip files, rebuild stations and zones, refresh every table.

    Trip files already loaded by an earlier run are skipped; the analysis
    tables are rebuilt from the whole loaded trip table. They go into a new
    snapshot under ``dest``, which readers (``snapshots.read_current``) see once
    it is complete.
    """
    ingest_new_files(spark, landing, f"{dest}/load", f"{dest}/_stream_checkpoints", max_files_per_trigger)
    written: list = []
    trips = read_loaded(spark, f"{dest}/load", "trips")

    def write(out: str) -> None:
        st = build_station_registry(spark, trips, tables_dir, out, written)
        build_analysis_tables(spark, trips, st, tables_dir, out, written)

    return _summary(spark, publish(spark, dest, write), written)
