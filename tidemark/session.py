"""Session settings and the shared folder where jobs write their tables.

Jobs write their outputs (new current tables, history appends, reports,
backup pieces) under the folder that the cluster names in
``spark.checkpoint.dir``. That folder is shared by every executor, so written
tables survive the loss of any executor and cut long lineages. A local session
without that setting gets a fresh temporary folder; a cluster session without
it is refused, because a machine-local folder is not visible to executors.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Runtime SQL settings the library relies on: adaptive execution to re-plan
# joins at runtime (size-checked broadcasts, skewed-partition splitting) and
# UTC session time so zone-free timestamps print as stored.
RUNTIME_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


# The library's own settings, read from the session when a job runs:
#   spark.tidemark.sliceRows            most rows of one key sorted by one window task
#   spark.tidemark.sliceSampleFraction  sample used to find keys above that size
#   spark.tidemark.streamBuckets        key buckets of the feed stream's state


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the library expects; returns the session."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables, from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="tidemark-")
    sc.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared root."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/tidemark/{job}/{stamp}-{uuid.uuid4().hex[:12]}"
