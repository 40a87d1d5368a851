"""Registry of the jobs and streams that can be started by name."""

import inspect
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame

import landfall.climate.jobs
import landfall.deliveries.jobs
import landfall.functions.recipes
import landfall.incremental.jobs
import landfall.linking.jobs
import landfall.models.jobs
import landfall.operators.recipes
import landfall.plans.jobs
import landfall.quality.jobs
import landfall.reports.jobs
import landfall.sources.recipes
from landfall.streaming import corrections, weather

# Every public function in these modules that takes a ``data_dir`` is registered as a job.
JOB_MODULES = (
    landfall.plans.jobs,
    landfall.deliveries.jobs,
    landfall.quality.jobs,
    landfall.incremental.jobs,
    landfall.reports.jobs,
    landfall.climate.jobs,
    landfall.linking.jobs,
    landfall.models.jobs,
    landfall.sources.recipes,
    landfall.operators.recipes,
    landfall.functions.recipes,
)

# Parsers for option values, keyed by the type of the option's default.
OPTION_PARSERS = {
    date: date.fromisoformat,
    tuple: lambda text: tuple(map(int, text.split(","))),
}

# Source tables that continuously receive new files, each in a subdirectory named after the table.
STREAM_SOURCES = ("arrivals", "arrival_updates", "city_temperatures")

# Maps each stream to its function and inputs (streaming sources or staging tables).
STREAMS = {
    "corrections": (corrections.track_corrections, ["arrival_updates"]),
    "departures": (corrections.match_departures, ["arrivals", "arrival_updates"]),
    "weather": (weather.track_weather, ["city_temperatures"]),
}

# Maps each table that streams append to, to the name and reader of its current-state view.
LIVE_VIEWS = {
    corrections.CORRECTED_TABLE: ("current_records", corrections.current_records),
    weather.LIVE_WEATHER_TABLE: ("current_weather", weather.current_weather),
}


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs that run on a directory of source tables, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(job).parameters
    }


def get_job_options(job: Callable[..., DataFrame]) -> dict[str, object]:
    """Return a job's configurable options and their defaults, excluding directory parameters."""
    return {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
        if type(parameter.default) in OPTION_PARSERS
    }


def parse_options(
    job: Callable[..., DataFrame], assignments: Iterable[str]
) -> dict[str, object]:
    """Parse strings such as 'as_of=2018-03-31' into keyword arguments for a job."""
    defaults, options = get_job_options(job), {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in defaults:
            raise ValueError(f"{job.__name__} has no option {name!r}")
        options[name] = OPTION_PARSERS[type(defaults[name])](raw_value)
    return options
