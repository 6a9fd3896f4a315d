"""End-to-end archive study: build two extracts and summary metrics from five text datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.functions.readings import element_in
from isohyet.jobs.restart import ResumableOutputs
from isohyet.operators.inventory import active_station_count
from isohyet.operators.observations import (
    observation_count,
    observations_in_country,
    summarize_country_years,
    years_covered,
)
from isohyet.operators.rows import union_extracts, count_copies, with_country_code
from isohyet.operators.stations import station_count
from isohyet.schema import CORE_ELEMENTS, OBSERVATION_COLUMNS, TEMPERATURE_ELEMENTS
from isohyet.sources.archive_folder import ArchiveFolder

DISTINCT_OBSERVATIONS = "distinct_observations"
TEMPERATURE_EXTRACT = "temperature_extract"
RAINFALL_MEANS = "rainfall_by_country_year"


def run_study(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str,
    country: str = "NZ",
    year: int = 2017,
    repartition: bool = False,
) -> DataFrame:
    """Run the study, write outputs to ``output_dir`` and return metrics as ``metric`` and ``n``.

    The yearly files are parsed once and the deduplicated core observations are written as Parquet.
    The country's temperature extract and the mean rainfall by country and year are derived from
    that as headerless CSV. A rerun reuses completed outputs unless the yearly files have changed.
    """
    archive = ArchiveFolder(spark, archive_dir, repartition)
    outputs = ResumableOutputs(spark, archive.daily_folder)
    distinct_df = outputs.parquet(
        _count_core_copies(archive.daily()), f"{output_dir}/{DISTINCT_OBSERVATIONS}"
    )
    temperatures = distinct_df.filter(element_in(TEMPERATURE_ELEMENTS)).select(
        *OBSERVATION_COLUMNS
    )
    extract_df = outputs.csv(
        observations_in_country(temperatures, country),
        f"{output_dir}/{TEMPERATURE_EXTRACT}_{country}",
    )
    rainfall = outputs.csv(
        summarize_country_years(distinct_df.filter(element_in(["PRCP"]))).drop(
            "n_values"
        ),
        f"{output_dir}/{RAINFALL_MEANS}",
    )

    stations = with_country_code(archive.stations())
    metrics = {
        "stations": station_count(stations),
        "stations_in_states": station_count(
            stations.join(archive.states(), "state_code", "semi")
        ),
        "stations_in_countries": station_count(
            stations.join(archive.countries(), "country_code", "semi")
        ),
        f"active_{year}": active_station_count(archive.inventory(), year),
        "observations": distinct_df.agg(F.coalesce(F.sum("n_copies"), F.lit(0))),
        "core_observations": observation_count(
            distinct_df.filter(element_in(CORE_ELEMENTS))
        ),
        "temperature_rows": observation_count(extract_df),
        "temperature_years": years_covered(extract_df),
        "rainfall_rows": observation_count(rainfall),
    }
    return union_extracts(
        *(
            df.select(F.lit(name), "*").toDF("metric", "n")
            for name, df in metrics.items()
        )
    )


def _count_core_copies(observations: DataFrame) -> DataFrame:
    """Return distinct core rows with ``n_copies``; count non-core rows in one all-null row."""
    is_core = element_in(CORE_ELEMENTS)
    masked_columns = (
        F.when(is_core, F.col(name)).alias(name) for name in OBSERVATION_COLUMNS
    )
    return count_copies(observations.select(*masked_columns))
