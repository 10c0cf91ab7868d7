"""Daily gas allocation on Spark: disaggregate annual volumes into weather-corrected daily volumes."""

from gasalloc.operators.allocation import Allocation
from gasalloc.periods import Period
from gasalloc.runs.allocation import AllocationRun, allocate
from gasalloc.runs.observatory import run_by_observatory
from gasalloc.runs.snapshot import run_snapshot
from gasalloc.sources.inputs import Inputs

__all__ = [
    "Allocation",
    "AllocationRun",
    "Inputs",
    "Period",
    "allocate",
    "run_by_observatory",
    "run_snapshot",
]
