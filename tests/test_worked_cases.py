"""Hand-calculated boundary cases for each definition. All observations are synthetic."""

import math
from datetime import date

import pytest
from pytest import approx

from isohyet.jobs.quality_control import run_quality_control
from isohyet.operators import climate, extremes, seasons
from isohyet.operators.places import place_names
from isohyet.spatial.splicing import merged_site_records
from tests.builders import (
    make_observation,
    make_observations_df,
    collect_sorted_rows,
    make_daily_series,
    make_sites_df,
)


def make_month_observations(station, year, month, element, value, n_days=20):
    return make_daily_series(
        station, f"{year}-{month:02}-01", element, [value] * n_days
    )


def test_heat_waves_require_100_observed_days_and_three_consecutive_above_p90(spark):
    # The values are 1 to 100, so the threshold is 90. Only the first run has three days above it.
    warm_period = [91, 100, 92, 1, 93, 94, 90, 95, 96, None, 97, 98, 2, 99]
    values = [*warm_period, *range(3, 90)]
    rows = make_daily_series("A", "2015-12-30", "TMAX", values)
    rows += make_daily_series("one day short", "2015-12-30", "TMAX", values[:-1])
    assert collect_sorted_rows(
        extremes.heat_waves(make_observations_df(spark, rows))
    ) == [("A", date(2015, 12, 30), date(2016, 1, 1), 3, 100, 90)]


def test_northern_snow_season_starts_on_july_first(spark):
    rows = [
        row
        for station in "NS"
        for row in make_daily_series(station, "2016-06-29", "SNWD", [0, 5, 7])
    ]
    stations_df = make_sites_df(spark, {"N": (0, 0), "S": (-0.1, 0)})
    june_30 = date(2016, 6, 30)
    july_1 = date(2016, 7, 1)
    assert collect_sorted_rows(
        seasons.snow_seasons(make_observations_df(spark, rows), stations_df)
    ) == [
        ("N", 2015, june_30, june_30, 1, 5),
        ("N", 2016, july_1, july_1, 1, 7),
        ("S", 2016, june_30, july_1, 2, 7),
    ]


def test_frost_free_seasons_depend_on_hemisphere_and_require_300_days(spark):
    def make_tmin_values(n_days, *frost_days):
        return [-1 if day in frost_days else 0 for day in range(1, n_days + 1)]

    rows = make_daily_series(
        "N", "2015-01-01", "TMIN", make_tmin_values(300, 10, 181, 182, 290)
    )
    rows += make_daily_series("S", "2015-07-01", "TMIN", make_tmin_values(300, 31, 276))
    rows += make_daily_series(
        "short", "2015-01-01", "TMIN", make_tmin_values(299, 10, 290)
    )
    seasons_df = seasons.frost_free_seasons(
        make_observations_df(spark, rows), make_sites_df(spark, {"S": (-40, 0)})
    )
    assert collect_sorted_rows(seasons_df) == [
        ("N", 2015, 300, date(2015, 6, 30), date(2015, 7, 1), 0),
        ("S", 2015, 300, date(2015, 7, 31), date(2016, 4, 1), 244),
    ]


def test_return_levels_require_five_years_with_300_days(spark):
    def make_year_observations(station, year_offset, maximum, n_days=300):
        return make_daily_series(
            station,
            f"{2010 + year_offset}-01-01",
            "PRCP",
            [maximum] + [0] * (n_days - 1),
        )

    # Mean 100 and standard deviation 20; the Gumbel factors are 1.3046 and 2.5923.
    annual_maxima = [80, 80, 100, 120, 120]
    rows = [
        row
        for n, maximum in enumerate(annual_maxima)
        for row in make_year_observations("A", n, maximum)
    ]
    rows += make_year_observations("A", 5, 999, n_days=299)
    rows += [
        row for n in range(4) for row in make_year_observations("four years", n, 50)
    ]
    assert collect_sorted_rows(
        extremes.rainfall_return_levels(make_observations_df(spark, rows))
    ) == [("A", 5, 100, approx(126.091, abs=0.001), approx(151.846, abs=0.001))]


def test_trend_pools_calendar_months_with_three_complete_years(spark):
    # January rises by 1 per year and July by 3. March is one day short in its third year.
    rows = []
    for n in range(3):
        rows += make_month_observations(
            "A", 2010 + n, 1, "TMAX", n
        ) + make_month_observations("A", 2013 + n, 7, "TMAX", 200 + 3 * n)
        rows += make_month_observations(
            "A", 2010 + n, 3, "TMAX", 50 * n, n_days=19 if n == 2 else 20
        )
    trends_df = climate.station_temperature_trends(make_observations_df(spark, rows))
    assert collect_sorted_rows(trends_df) == [("A", "TMAX", 6, approx(20))]


def test_tied_seasons_share_a_drought_percentile(spark):
    means = {2010: 30, 2011: 10, 2012: 20, 2013: 20, 2014: 50}
    rows = [
        row
        for year, mean in means.items()
        for month in (1, 2, 3)
        for row in make_month_observations("A", year, month, "PRCP", mean + month - 2)
    ]
    rows += [
        row
        for month in (1, 3)
        for row in make_month_observations("A", 2015, month, "PRCP", 0)
    ]
    # Gringorten plotting positions: 100 * (rank - 0.44) / 5.12 for ranks 4, 1, 2.5, 2.5 and 5.
    percentiles = [69.53125, 10.9375, 40.234375, 40.234375, 89.0625]
    assert collect_sorted_rows(
        climate.drought_percentiles(make_observations_df(spark, rows))
    ) == [
        ("A", year, 3, approx(mean), 5, approx(percentile))
        for (year, mean), percentile in zip(means.items(), percentiles)
    ]


def test_global_anomalies_weight_cells_by_area_not_station_count(spark):
    coordinates = {"A": (61, 1), "B": (62, 2), "C": (-1, 1)}
    anomalies = {"A": 10, "B": 30, "C": -4}
    rows = [
        row
        for station, anomaly in anomalies.items()
        for year in (2010, 2011, 2012)
        for row in make_month_observations(
            station, year, 1, "TMAX", 100 + (year - 2011) * anomaly
        )
    ]
    result_df = climate.global_temperature_anomalies(
        make_observations_df(spark, rows), make_sites_df(spark, coordinates)
    )
    north_weight = math.cos(math.radians(62.5))
    south_weight = math.cos(math.radians(2.5))
    assert collect_sorted_rows(
        result_df.filter("obs_year = 2012"), "region", "n_cells", "anomaly"
    ) == [
        ("north", 1, approx(20)),
        ("south", 1, approx(-4)),
        (
            "world",
            2,
            approx(
                (20 * north_weight - 4 * south_weight) / (north_weight + south_weight)
            ),
        ),
    ]


def test_place_names_unions_countries_and_states(tiny):
    names = collect_sorted_rows(place_names(tiny.countries(), tiny.states()))
    assert names[0] == ("country", "AQ", "Atoll One [United States]")
    assert names[-2:] == [("state", "TX", "TEXAS"), ("state", "WY", "WYOMING")]
    assert len(names) == tiny.countries().count() + 2


@pytest.mark.parametrize("copies", [1, 2])
def test_quality_checks_apply_only_to_rows_that_passed_earlier_checks(
    spark, tmp_path, copies
):
    day = "2016-01-02"
    rows = [
        *make_daily_series("edge", "2016-01-01", "TMAX", [450, 600, 440, 601, -9999]),
        *make_daily_series("spike", "2016-01-01", "TMIN", [0, 151, -10]),
        make_observation("spike", day, "TMAX", 100),
        *make_daily_series("gap", "2016-01-01", "TMAX", [0, 500]),
        make_observation("gap", "2016-01-03", "TMAX", 0, quality_flag="X"),
        make_observation("turned", day, "TMAX", 10),
        make_observation("turned", day, "TMIN", 11),
        make_observation("turned", day, "PRCP", 0),
        make_observation("turned", day, "SNOW", -1),
        make_observation("turned", day, "AWND", -1),
    ]
    clean_df, quarantine_df = run_quality_control(
        make_observations_df(spark, rows * copies), str(tmp_path)
    )
    assert collect_sorted_rows(quarantine_df, "station_id", "value", "reason") == [
        ("edge", -9999, "incomplete"),
        ("edge", 601, "range"),
        ("gap", 0, "flagged"),
        ("spike", 151, "spike"),
        ("turned", -1, "range"),
        ("turned", 10, "inverted"),
        ("turned", 11, "inverted"),
    ]
    assert clean_df.count() == len(rows) - 8


def test_merged_site_records_prefer_longest_station_record_for_each_day(spark):
    # Adjacent stations are 890 m apart, so A connects to C only through B. A has no observations.
    stations_df = make_sites_df(spark, {"A": (0, 0), "B": (0.008, 0), "C": (0.016, 0)})
    rows = make_daily_series("B", "2016-01-01", "PRCP", [1, 2]) + make_daily_series(
        "C", "2016-01-02", "PRCP", [7, 8, 9]
    )
    rows += [
        make_observation(station, "2016-01-01", "TMIN", n)
        for n, station in enumerate(["C", "B", "Z"])
    ]
    merged_df = merged_site_records(make_observations_df(spark, rows), stations_df)
    assert collect_sorted_rows(merged_df) == [
        ("A", "PRCP", date(2016, 1, 1), 1, "B", 1),
        ("A", "PRCP", date(2016, 1, 2), 7, "C", 2),
        ("A", "PRCP", date(2016, 1, 3), 8, "C", 1),
        ("A", "PRCP", date(2016, 1, 4), 9, "C", 1),
        ("A", "TMIN", date(2016, 1, 1), 1, "B", 2),
        ("Z", "TMIN", date(2016, 1, 1), 2, "Z", 1),
    ]
