"""Registry of all queries by name, used by the CLI and other tools."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.plans.alerting import queries as alerting
from fleetpulse.plans.capacity import queries as capacity
from fleetpulse.plans.ingest import queries as ingest
from fleetpulse.plans.learning import queries as learning
from fleetpulse.plans.quality import queries as quality
from fleetpulse.plans.series import queries as series
from fleetpulse.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (ingest, alerting, streaming, quality, series, capacity, learning)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
