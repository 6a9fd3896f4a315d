"""Test station and observation operators on a small archive with hand-computed results."""

import pytest

from isohyet.operators import inventory, networks, observations, places, rows, stations
from isohyet.schema import CORE_ELEMENTS
from isohyet.sources.tables import Tables
from tests.builders import make_df, collect_sorted_rows


def collect_with_station_numbers(df, *columns):
    """Collect sorted rows with station IDs reduced to their last digit, or just the digits if no columns are given."""
    numbered_rows = [
        (int(row[0][-1]), *row[1:])
        for row in collect_sorted_rows(df, "station_id", *columns)
    ]
    return numbered_rows if columns else [number for number, in numbered_rows]


def test_counts(tiny):
    assert collect_sorted_rows(stations.station_count(tiny.stations())) == [(6,)]
    assert collect_sorted_rows(observations.observation_count(tiny.daily())) == [(13,)]
    assert rows.deduplicate(tiny.daily()).count() == 11


def test_selected_and_excluded_elements_cover_all_distinct_rows(tiny):
    core_df = rows.select_elements(tiny.daily(), CORE_ELEMENTS)
    non_core_df = rows.exclude_elements(tiny.daily(), CORE_ELEMENTS)
    assert collect_sorted_rows(
        rows.union_extracts(core_df, non_core_df)
    ) == collect_sorted_rows(rows.deduplicate(tiny.daily()))
    element_counts_df = observations.observations_per_element(tiny.daily())
    assert collect_sorted_rows(element_counts_df) == [
        ("PRCP", 5),
        ("SNOW", 1),
        ("TMAX", 2),
        ("TMIN", 2),
    ]


def test_core_flag_and_blank_normalization(spark):
    elements_df = make_df(
        spark, [(None,), ("  ",), (" TMAX",), ("TMAX",), ("tmax",)], "element string"
    )
    assert [
        flag for _, flag in collect_sorted_rows(rows.with_core_flag(elements_df))
    ] == [0, 0, 0, 1, 0]
    trimmed_df = rows.normalize_blanks(elements_df, ["element"])
    assert collect_sorted_rows(trimmed_df) == [
        (None,),
        (None,),
        ("TMAX",),
        ("TMAX",),
        ("tmax",),
    ]


def test_sampling(tiny):
    assert rows.sample_rows(tiny.daily(), 5).count() == 5
    assert rows.sample_rows(tiny.daily()).count() == 13
    assert collect_sorted_rows(
        rows.sample_rows(tiny.daily(), 2, ["value"]), "value"
    ) == [(None,), (-15.0,)]


def test_temperature_extract_and_year_coverage(tiny):
    extract_df = observations.temperature_extract(tiny.daily(), "NZ")
    assert collect_sorted_rows(extract_df, "value") == [(-15.0,), (80.0,), (210.0,)]
    assert collect_sorted_rows(observations.observations_per_year(extract_df)) == [
        (2000, 2),
        (2001, 1),
    ]
    assert collect_sorted_rows(observations.years_covered(extract_df)) == [(2,)]


def test_rainfall_mean_drops_duplicate_rows_but_keeps_equal_values(tiny):
    means_df = observations.mean_by_country_year(tiny.daily())
    assert collect_sorted_rows(means_df) == [("NZ", 2000, 20.0), ("US", 2001, 0.0)]


def test_station_filters(tiny):
    stations_df = tiny.stations()
    assert collect_with_station_numbers(
        stations.stations_in_hemisphere(stations_df)
    ) == [4, 5, 6]
    assert collect_with_station_numbers(
        stations.stations_in_hemisphere(stations_df, "south")
    ) == [1, 2, 3]
    assert collect_with_station_numbers(
        stations.stations_in_country(stations_df, "US")
    ) == [4, 5]
    assert collect_with_station_numbers(
        stations.stations_by_id(stations_df, ["XXT00000006", "ZZT00000000"])
    ) == [6]
    assert collect_with_station_numbers(stations.stations_by_id(stations_df, [])) == []


def test_network_filters(tiny):
    stations_df = tiny.stations()
    assert collect_with_station_numbers(networks.stations_without_wmo(stations_df)) == [
        2,
        3,
        5,
        6,
    ]
    assert collect_with_station_numbers(
        networks.stations_in_network(stations_df, "GSN")
    ) == [1, 4]
    assert collect_with_station_numbers(
        networks.stations_in_all_networks(stations_df, ["GSN", "HCN"])
    ) == [4]
    assert collect_with_station_numbers(
        networks.stations_without_network_flag(stations_df)
    ) == [1, 2, 3, 6]
    assert collect_with_station_numbers(
        networks.stations_outside_networks(stations_df, ["HCN", "CRN"])
    ) == [1, 2, 3, 6]
    assert collect_sorted_rows(networks.network_summary(stations_df)) == [
        (6, 2, 1, 1, 4, 4, 1, 0)
    ]


def test_inventory_profiles(tiny):
    inventory_df = tiny.inventory()
    spans = collect_with_station_numbers(
        inventory.station_year_span(inventory_df), "first_year", "last_year"
    )
    assert spans == [(1, 1990, 2001), (2, 2000, 2000), (4, 1980, 1985)]
    profile = collect_with_station_numbers(
        inventory.station_element_profile(inventory_df),
        "n_elements",
        "n_core",
        "n_other",
    )
    assert profile == [(1, 6, 5, 1), (2, 2, 2, 0), (4, 1, 0, 1)]
    distinct_counts_df = inventory.station_element_count(inventory_df, distinct=True)
    assert collect_with_station_numbers(distinct_counts_df, "n_elements") == [
        (1, 6),
        (2, 1),
        (4, 1),
    ]
    assert collect_with_station_numbers(
        inventory.station_core_count(inventory_df), "n_core"
    ) == [(1, 5), (2, 1)]
    assert collect_with_station_numbers(
        inventory.station_other_count(inventory_df), "n_other"
    ) == [(1, 1), (4, 1)]
    assert collect_with_station_numbers(
        inventory.stations_with_all_core(inventory_df)
    ) == [1]


def test_element_counts_match_profile_on_deduplicated_inventory(spark, awkward_tables):
    inventory_df = Tables(spark, awkward_tables).inventory().distinct()
    profile_df = inventory.station_element_profile(inventory_df)
    count_fns = {
        "n_core": inventory.station_core_count,
        "n_other": inventory.station_other_count,
    }
    for column, count_fn in count_fns.items():
        profile_counts = collect_sorted_rows(
            profile_df.filter(f"{column} > 0"), "station_id", column
        )
        assert collect_sorted_rows(count_fn(inventory_df)) == profile_counts


@pytest.mark.parametrize(
    ("match", "n_rows", "n_stations"), [("boundary", 2, 1), ("span", 6, 2)]
)
def test_active_inventory_and_stations_in_year(tiny, match, n_rows, n_stations):
    assert inventory.inventory_in_year(tiny.inventory(), 2000, match).count() == n_rows
    assert collect_sorted_rows(
        inventory.active_station_count(tiny.inventory(), 2000, match)
    ) == [(n_stations,)]


def test_station_counts_by_country_and_state(tiny):
    stations_df = tiny.stations()
    country_counts_df = places.stations_per_country(stations_df, tiny.countries())
    assert collect_sorted_rows(country_counts_df) == [
        (None, 1),
        ("New Zealand", 3),
        ("United States", 2),
    ]
    assert collect_sorted_rows(
        places.stations_per_state(stations_df, tiny.states())
    ) == [(None, 5), ("TEXAS", 1)]
    countries_df = places.countries_with_station_counts(tiny.countries(), stations_df)
    assert [n for _, _, n in collect_sorted_rows(countries_df)] == [0, 0, 3, 2]
    states_df = places.states_with_station_counts(tiny.states(), stations_df)
    assert collect_sorted_rows(states_df) == [("TX", "TEXAS", 1), ("WY", "WYOMING", 0)]
    territories_df = places.filter_territories_by_owner(countries_df, "United States")
    assert collect_sorted_rows(territories_df, "country_code") == [("AQ",), ("GQ",)]


def test_station_join_keeps_stations_without_observations_and_drops_unknown_ids(tiny):
    joined_df = stations.stations_with_observations(
        tiny.stations(), tiny.inventory(), tiny.daily()
    )
    assert joined_df.count() == 15
    unmatched_df = joined_df.filter("obs_date IS NULL")
    assert collect_with_station_numbers(unmatched_df, "n_elements") == [
        (3, None),
        (5, None),
        (6, None),
    ]


@pytest.mark.parametrize(
    "call",
    [
        lambda: stations.in_hemisphere("up"),
        lambda: networks.in_network("gsn"),
        lambda: inventory.is_active_in_year(2017, "nearby"),
    ],
)
def test_invalid_options_raise_value_error(spark, call):
    with pytest.raises(ValueError, match="must be"):
        call()
