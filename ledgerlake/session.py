"""Session settings and the shared work folder.

Jobs that store tables, progress or stream checkpoints put them under the
folder the cluster names in ``spark.checkpoint.dir``: that folder is on shared
storage, so any executor or a restarted driver can read what was written.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job of this library expects.  AQE re-plans joins from runtime
# sizes (turning a join into a broadcast only when the measured side is small)
# and splits skewed shuffle partitions; UTC keeps block times stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.nestedSchemaPruning.enabled": "true",
}


def build_session(master: str | None = None, app: str = "ledgerlake", **extra: str) -> SparkSession:
    """A session with the recommended settings; ``extra`` overrides them."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **extra}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ship_library(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the SQL settings that can change on a running session."""
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and the session runs in local mode (tests, one machine),
    a fresh local folder is taken and registered; on a cluster an unset
    checkpoint folder is an error, since a machine-local folder would not be
    visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="ledgerlake-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/ledgerlake/{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[int] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per SparkContext).

    The pandas UDFs of this library refer to its modules, which Python workers
    must import.  When the package is not installed on the executors, it is
    zipped on the driver and distributed with ``addPyFile``, the same way
    ``--py-files`` ships code.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="ledgerlake-code-"), "ledgerlake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for file in files:
                if file.endswith((".py", ".sql", ".txt")):
                    full = os.path.join(folder, file)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
