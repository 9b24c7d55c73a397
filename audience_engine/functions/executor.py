"""Shipping the package's executor-side Python with each task.

The few functions that run in Python on the executors (the ledger document
check, the batch sender) live in modules registered here to be pickled by
value, so tasks carry their code and the executors need not have this
package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
