"""Where jobs keep the tables, staging folders and stream checkpoints they write.

Jobs that materialise data (landing tables, staging folders, streaming checkpoints) write
under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``, read from the
session.  Every run gets its own fresh sub-folder, so concurrent runs never collide and
nothing a run did not create is ever touched.
"""

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when the session names none."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared root for one run of job ``label``."""
    return f"{shared_root(spark)}/ledgerlake/{label}-{uuid.uuid4().hex[:16]}"
