"""Session helpers: where jobs keep their outputs, and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A derived table is broadcast only when its size, measured after materializing it, is at most this.
BROADCAST_MAX_BYTES = 64 << 20


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, where jobs write their tables.

    When the setting is absent and Spark runs in local mode (tests, a laptop), a fresh temporary
    folder is created and registered as the checkpoint directory. On a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir appends a random sub-folder; use its parent as the root
        return current.rstrip("/").rsplit("/", 1)[0]
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="salescope-")
        sc.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a shared folder (for example on HDFS or object storage)")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the work root for one run of the job ``name``."""
    return f"{work_root(spark)}/salescope-runs/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` to the reliable checkpoint folder (survives lost executors)."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Materialize a derived table and mark it for broadcast only if its measured size allows.

    Above ``max_bytes`` the table is returned unmarked and joins fall back to a shuffle join.
    """
    small = materialize(df)
    fixed = 16 * (1 + len(small.columns))
    text = [F.coalesce(F.octet_length(F.to_json(F.struct(f.name))), F.lit(0)) for f in small.schema.fields if f.dataType.simpleString().startswith(("string", "binary", "array", "map", "struct"))]
    size = small.agg(F.sum(sum(text, F.lit(fixed)))).first()[0]
    return F.broadcast(small) if (size or 0) <= max_bytes else small


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (as ``--py-files`` would), once per context.

    Jobs that run pandas code on executors call this first; when the package is already installed
    on the executors the extra copy is harmless.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="salescope-pkg-"), "salescope.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
