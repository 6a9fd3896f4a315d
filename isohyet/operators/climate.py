"""Monthly and annual climate statistics, computed from daily values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions.readings import country_code, obs_month, obs_year
from isohyet.operators.day_values import monthly_means, pivot_daily_values
from isohyet.schema import (
    CLIMATE_ELEMENTS,
    FREEZING_POINT,
    TEMPERATURE_ELEMENTS,
    WET_DAY_PRCP,
)
from isohyet.spatial.sites import station_sites

# Minimum number of years in which a calendar month must be complete to compute its normal.
MIN_NORMAL_YEARS = 3

# A summer day has a maximum above 25 degrees. Heating degree days accrue below a daily mean of 18.
SUMMER_DAY_THRESHOLD = 250.0
HEATING_BASE_CELSIUS = 18.0


def monthly_station_summary(observations: DataFrame) -> DataFrame:
    """Return mean temperatures, total precipitation and observed day counts per station and month."""
    daily_df = pivot_daily_values(observations, CLIMATE_ELEMENTS)
    return daily_df.groupBy("station_id", obs_year(), obs_month()).agg(
        F.count("tmax").alias("tmax_days"),
        F.count("tmin").alias("tmin_days"),
        F.count("prcp").alias("prcp_days"),
        F.avg("tmax").alias("mean_tmax"),
        F.avg("tmin").alias("mean_tmin"),
        F.sum("prcp").alias("total_prcp"),
    )


def monthly_normals(
    observations: DataFrame,
    elements: Sequence[str] = CLIMATE_ELEMENTS,
    min_years: int = MIN_NORMAL_YEARS,
) -> DataFrame:
    """Return each station's calendar-month normals and interannual standard deviation (``spread``)."""
    return (
        monthly_means(observations, elements)
        .groupBy("station_id", "element", "obs_month")
        .agg(
            F.count("*").alias("n_years"),
            F.avg("mean_value").alias("normal"),
            F.stddev_samp("mean_value").alias("spread"),
        )
        .filter(F.col("n_years") >= min_years)
    )


def monthly_anomalies(
    observations: DataFrame, elements: Sequence[str], min_years: int = MIN_NORMAL_YEARS
) -> DataFrame:
    """Return complete months with their ``anomaly`` from the normal, or null if there is no normal."""
    calendar_month_window = Window.partitionBy("station_id", "element", "obs_month")
    has_normal = F.count("*").over(calendar_month_window) >= min_years
    normal = F.when(has_normal, F.avg("mean_value").over(calendar_month_window))
    return monthly_means(observations, elements).withColumn(
        "anomaly", F.col("mean_value") - normal
    )


def country_monthly_temperatures(observations: DataFrame) -> DataFrame:
    """Return monthly mean TMAX and TMIN per country, weighting all stations equally."""
    return (
        monthly_means(observations, TEMPERATURE_ELEMENTS, min_days=1)
        .groupBy(country_code(), "element", "obs_year", "obs_month")
        .agg(F.count("*").alias("n_stations"), F.avg("mean_value").alias("mean_value"))
    )


def gridded_temperature_anomalies(
    observations: DataFrame, stations: DataFrame, cell_degrees: int = 5
) -> DataFrame:
    """Return the mean monthly TMAX anomaly for each cell of a latitude-longitude grid.

    Cells are keyed by their south-west corner. Latitude 90 and longitude 180 fall in the last cell.
    """

    def snap_to_grid(coordinate_col: str, upper_bound: int) -> Column:
        max_index = F.lit((upper_bound - 1) // cell_degrees)
        index = F.least(F.floor(F.col(coordinate_col) / cell_degrees), max_index)
        return (index * cell_degrees).cast("int")

    station_cells = station_sites(stations).select(
        "station_id",
        snap_to_grid("latitude", 90).alias("lat_south"),
        snap_to_grid("longitude", 180).alias("lon_west"),
    )
    return (
        monthly_anomalies(observations, ["TMAX"])
        .filter(F.col("anomaly").isNotNull())
        .join(station_cells, "station_id")
        .groupBy("lat_south", "lon_west", "obs_year", "obs_month")
        .agg(F.count("*").alias("n_stations"), F.avg("anomaly").alias("anomaly"))
    )


def global_temperature_anomalies(
    observations: DataFrame, stations: DataFrame, cell_degrees: int = 5
) -> DataFrame:
    """Return the monthly TMAX anomaly for the ``north``, ``south`` and ``world`` regions.

    Grid cells are weighted by area, so dense station networks do not bias the mean.
    """
    centre_latitude = F.col("lat_south") + cell_degrees / 2
    area_weight = F.cos(F.radians(centre_latitude))
    regions = F.array(
        F.when(centre_latitude < 0, "south").otherwise("north"), F.lit("world")
    )
    return (
        gridded_temperature_anomalies(observations, stations, cell_degrees)
        .withColumn("region", F.explode(regions))
        .groupBy("region", "obs_year", "obs_month")
        .agg(
            F.count("*").alias("n_cells"),
            F.sum("n_stations").alias("n_stations"),
            (F.sum(area_weight * F.col("anomaly")) / F.sum(area_weight)).alias(
                "anomaly"
            ),
        )
    )


def station_temperature_trends(
    observations: DataFrame, min_years: int = MIN_NORMAL_YEARS
) -> DataFrame:
    """Return each station's TMAX and TMIN trend per decade.

    The least-squares slope is pooled over calendar months that are each centred on their own
    means, so a series that starts in winter and ends in summer shows no spurious warming.
    """
    n_years = F.col("n_years")
    slope = F.try_divide(
        F.sum(n_years * F.col("covariance")), F.sum(n_years * F.col("variance"))
    )
    return (
        monthly_means(observations, TEMPERATURE_ELEMENTS)
        .groupBy("station_id", "element", "obs_month")
        .agg(
            F.count("*").alias("n_years"),
            F.covar_pop("obs_year", "mean_value").alias("covariance"),
            F.var_pop("obs_year").alias("variance"),
        )
        .filter(n_years >= min_years)
        .groupBy("station_id", "element")
        .agg(F.sum(n_years).alias("n_months"), (10 * slope).alias("trend_per_decade"))
    )


def annual_climate_indices(observations: DataFrame) -> DataFrame:
    """Return frost, summer and wet day counts and heating degree days per station and year.

    An index is null, not zero, if the year has none of the daily values it requires.
    """
    tmax = F.col("tmax")
    tmin = F.col("tmin")
    prcp = F.col("prcp")
    degrees_below_base = HEATING_BASE_CELSIUS - (tmax + tmin) / 20
    daily_df = pivot_daily_values(observations, CLIMATE_ELEMENTS)
    return daily_df.groupBy("station_id", obs_year()).agg(
        F.count("*").alias("n_days"),
        F.sum((tmin < FREEZING_POINT).cast("int")).alias("frost_days"),
        F.sum((tmax > SUMMER_DAY_THRESHOLD).cast("int")).alias("summer_days"),
        F.sum((prcp >= WET_DAY_PRCP).cast("int")).alias("wet_days"),
        F.sum(F.when(degrees_below_base < 0, 0.0).otherwise(degrees_below_base)).alias(
            "heating_degree_days"
        ),
    )


def drought_percentiles(
    observations: DataFrame, n_months: int = 3, min_years: int = 5
) -> DataFrame:
    """Rank rolling precipitation over ``n_months`` complete months against that period in all years.

    Each window is keyed by its last month. ``percentile`` is the Gringorten plotting position of
    its ``mean_prcp``, so it is non-parametric. A value of 20 or less commonly indicates drought.
    """
    month_index = F.col("obs_year") * 12 + F.col("obs_month")
    rolling_window = (
        Window.partitionBy("station_id").orderBy("month").rangeBetween(1 - n_months, 0)
    )
    calendar_month_window = Window.partitionBy("station_id", "obs_month")
    rank_window = calendar_month_window.orderBy("compared")
    average_rank = (F.rank().over(rank_window) + F.count("*").over(rank_window)) / 2
    return (
        monthly_means(observations, ["PRCP"])
        .withColumn("month", month_index)
        .withColumns(
            {
                "mean_prcp": F.avg("mean_value").over(rolling_window),
                "length": F.count("*").over(rolling_window),
            }
        )
        .filter(F.col("length") == n_months)
        .withColumn("compared", F.round("mean_prcp", 6))
        .withColumns(
            {"rank": average_rank, "n_years": F.count("*").over(calendar_month_window)}
        )
        .filter(F.col("n_years") >= min_years)
        .withColumn(
            "percentile", 100 * (F.col("rank") - 0.44) / (F.col("n_years") + 0.12)
        )
        .select(
            "station_id", "obs_year", "obs_month", "mean_prcp", "n_years", "percentile"
        )
    )
