"""Registry of predefined queries by name. Each takes a SparkSession and an input directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farelane.analytics import queries as analytics
from farelane.dashboard import queries as dashboard
from farelane.ingest import queries as ingest
from farelane.learning import queries as learning
from farelane.maintenance import queries as maintenance
from farelane.models import queries as models
from farelane.quality import queries as quality

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (ingest, models, dashboard, quality, maintenance, analytics, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
