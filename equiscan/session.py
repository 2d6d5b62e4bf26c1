"""Session settings and the shared work folder.

Jobs that write (the store, quarantine tables, streaming checkpoints) put
their output under the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Settings every job relies on.

    * UTC session time (timestamps in the feeds carry no zone).
    * Of a key repeated in a JSON object the last value counts.
    * Adaptive execution with skew-join splitting and partition coalescing.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables, from the session's checkpoint setting.

    A single-machine (``local``) session without one gets a fresh folder of
    its own; on a cluster the setting is required, since a folder local to
    one machine is not visible to the executors.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get(WORK_DIR_CONF, None)
    if not d and sc.master.startswith("local"):
        import tempfile
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="equiscan-work-"))
        d = sc.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach")
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the work folder for one run of a writing job."""
    return f"{work_dir(spark)}/equiscan/{kind}/{uuid.uuid4().hex}"


_SHIPPED_CONF = "equiscan.pyfiles.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per session).

    The page parser runs in Python workers. On a cluster where the package is
    not installed on every node, the package folder is zipped into the shared
    work folder (or a fresh driver-side folder when none is set) and added with
    ``addPyFile``, which Spark distributes to every executor.
    """
    if spark.conf.get(_SHIPPED_CONF, "false") == "true":
        return
    import os
    import shutil
    import tempfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    try:
        target = f"{work_dir(spark)}/equiscan/pyfiles/{uuid.uuid4().hex}"
    except RuntimeError:
        target = None
    staging = tempfile.mkdtemp(prefix="equiscan-pyfiles-")
    archive = shutil.make_archive(os.path.join(staging, "equiscan"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir=os.path.basename(pkg_dir))
    if target is not None and target.startswith(("/", "file:")):
        local_target = target[len("file:"):] if target.startswith("file:") else target
        os.makedirs(local_target, exist_ok=True)
        archive = shutil.copy(archive, local_target)
    elif target is not None:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        dst = jvm.org.apache.hadoop.fs.Path(f"{target}/equiscan.zip")
        dst.getFileSystem(conf).copyFromLocalFile(jvm.org.apache.hadoop.fs.Path(archive), dst)
        archive = f"{target}/equiscan.zip"
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_CONF, "true")
