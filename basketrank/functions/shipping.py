"""Sending Python task code to executors.

Functions that run inside tasks (Arrow batch scorers, pandas state functions)
are pickled by value, so executors need numpy and pyarrow but not this package
to be installed; shipping it with ``--py-files`` works as well.
"""

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when sent to tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
