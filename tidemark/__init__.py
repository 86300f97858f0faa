"""tidemark: system-versioned tables and table recovery on Spark.

A versioned table is a ``Versioned`` pair of DataFrames (current rows and
closed history) described by a ``Spec``. The operators in ``tidemark.operators``
read it at any instant or interval, write new versions, repair and maintain
its history, and rebuild tables from snapshots and change segments; the jobs
in ``tidemark.plans`` and ``tidemark.streaming`` run them over stored tables.
"""

from tidemark.model import END, Spec, Versioned, end_col, ts_lit
from tidemark.session import configure, job_dir

__all__ = ["END", "Spec", "Versioned", "configure", "end_col", "job_dir", "ts_lit"]
