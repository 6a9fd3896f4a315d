"""Filter and count stations by observing network membership."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.operators.rows import label_matches

# Flag column for each network. HCN and CRN share a column, so they are mutually exclusive.
NETWORK_FIELDS = {"GSN": "gsn_flag", "HCN": "hcn_crn_flag", "CRN": "hcn_crn_flag"}


def in_network(network: str) -> Column:
    """Check whether a station belongs to the network. The result is never null."""
    if network not in NETWORK_FIELDS:
        raise ValueError(
            f"network must be one of {list(NETWORK_FIELDS)}, not {network!r}"
        )
    return F.col(NETWORK_FIELDS[network]).eqNullSafe(network)


def in_all_networks(networks: Sequence[str]) -> Column:
    """Check whether a station belongs to all of the given networks."""
    return reduce(and_, map(in_network, networks), F.lit(True))


def in_any_network(networks: Sequence[str] = tuple(NETWORK_FIELDS)) -> Column:
    """Check whether a station belongs to at least one of the given networks."""
    return reduce(or_, map(in_network, networks), F.lit(False))


def stations_in_network(stations: DataFrame, network: str) -> DataFrame:
    """Return the stations that belong to the given network."""
    return stations.filter(in_network(network))


def stations_in_all_networks(stations: DataFrame, networks: Sequence[str]) -> DataFrame:
    """Return the stations that belong to all of the given networks."""
    return stations.filter(in_all_networks(networks))


def stations_outside_networks(
    stations: DataFrame, networks: Sequence[str]
) -> DataFrame:
    """Return the stations in none of the networks, including those with a null or unknown flag."""
    return stations.filter(~in_any_network(networks))


def stations_without_network_flag(stations: DataFrame) -> DataFrame:
    """Return the stations with a null HCN/CRN flag, regardless of GSN membership."""
    return stations.filter(F.col("hcn_crn_flag").isNull())


def stations_without_wmo(stations: DataFrame) -> DataFrame:
    """Return the stations that have no international (WMO) id."""
    return stations.filter(F.col("wmo_id").isNull())


def network_summary(stations: DataFrame) -> DataFrame:
    """Summarize network membership in one row of station counts, computed in a single pass.

    Covers each network, the overlaps with GSN, and stations in neither HCN nor CRN.
    """
    count_exprs = (
        F.count_if(condition).alias(f"n_{label.lower().replace('+', '_')}")
        for label, condition in _network_predicates().items()
    )
    return stations.agg(F.count("*").alias("n_total"), *count_exprs)


def network_members(stations: DataFrame) -> DataFrame:
    """List the stations in each :func:`network_summary` category, plus those without a WMO id."""
    predicates = _network_predicates() | {"no_wmo": F.col("wmo_id").isNull()}
    members_df = label_matches(stations, "selection", predicates)
    return members_df.select("selection", "station_id", "station_name")


def _network_predicates() -> dict[str, Column]:
    return {
        "GSN": in_network("GSN"),
        "HCN": in_network("HCN"),
        "CRN": in_network("CRN"),
        "blank": F.col("hcn_crn_flag").isNull(),
        "neither": ~in_any_network(["HCN", "CRN"]),
        "GSN+HCN": in_all_networks(["GSN", "HCN"]),
        "GSN+CRN": in_all_networks(["GSN", "CRN"]),
    }
