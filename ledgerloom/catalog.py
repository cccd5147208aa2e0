"""Registry of built-in queries. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans.credit import queries as credit
from ledgerloom.plans.layoffs import queries as layoffs
from ledgerloom.plans.market import queries as market
from ledgerloom.plans.policy import queries as policy
from ledgerloom.plans.sales import queries as sales
from ledgerloom.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (layoffs, sales, market, credit, policy, streaming)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
