"""Where jobs keep their outputs and state.

Jobs that write (the refresh pipeline, incremental refreshes, streams) take
an output root as an argument.  When none is given they use a fresh folder
under the session's shared checkpoint directory (``spark.checkpoint.dir``),
which a cluster points at shared storage.  A local session without that
setting gets a temporary folder; a cluster session without it is an error,
since executors could not read each other's files.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint directory, set up locally when unset."""
    conf = spark.sparkContext.getConf()
    base = conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            base = None
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not re.fullmatch(r"local(\[[^]]*\])?", spark.sparkContext.master):
            raise ValueError("spark.checkpoint.dir must name a folder that every executor shares")
        base = tempfile.mkdtemp(prefix="macroseries-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def fresh_root(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def cut_lineage(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint in the shared checkpoint
    folder, so a result used by several branches is computed once and
    survives the loss of the executors that computed it."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
