"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from halfstar.queries import (
    deliveries,
    exploration,
    modelling,
    preparation,
    streams,
    study,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (deliveries, study, preparation, exploration, modelling, streams)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and inspect.getmodule(function) is module
    and name[0] != "_"
}
