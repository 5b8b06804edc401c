"""Job registry: public functions that take ``spark`` and ``data_dir`` and return a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from codelattice.plans.checkout import (
    changes,
    discovery,
    loading,
    publishing,
    records,
    refresh,
    replay,
)
from codelattice.plans.code import definitions, flow, imports
from codelattice.plans.graph import calls, data_flow, structure
from codelattice.plans.learning import graph_models, source_models
from codelattice.plans.log import (
    arrivals,
    audits,
    consumers,
    decoding,
    emissions,
    file_history,
    topics,
    traffic,
)
from codelattice.plans.store import inspection, inventory, maintenance, verification
from codelattice.streaming import incremental, monitors, sinks

_MODULES = (
    *(discovery, records, publishing, changes, loading, refresh, replay),
    *(definitions, imports, flow),
    *(topics, decoding, audits, emissions, arrivals, file_history, traffic, consumers),
    *(inspection, inventory, maintenance, verification),
    *(calls, structure, data_flow),
    *(source_models, graph_models),
    *(sinks, monitors, incremental),
)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_params and signature.return_annotation is DataFrame


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and _is_job(function)
}
