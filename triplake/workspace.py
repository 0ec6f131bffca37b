"""Where jobs keep the tables and checkpoints they write.

The root is the shared folder the cluster names in spark.checkpoint.dir, so that work
tables and streaming checkpoints survive the loss of any executor. Each run takes its
own sub-folder, so reruns never collide with earlier output.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared work folder: spark.checkpoint.dir, else the context's checkpoint dir.

    Where neither is set, Spark in local mode gets a new temporary folder; a cluster must
    name one that all its machines share.
    """
    context = spark.sparkContext
    root = context.getConf().get(CHECKPOINT_DIR_CONF, None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError(f"{CHECKPOINT_DIR_CONF} is not set; point it at a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="triplake-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


@dataclass(frozen=True)
class Layout:
    """Paths of one pipeline run: <root>/<layer>/<dataset> and a checkpoint per query."""

    root: str
    dataset: str = "taxi_trips"

    def table(self, layer: str) -> str:
        return f"{self.root}/tables/{layer}/{self.dataset}"

    def checkpoint(self, layer: str) -> str:
        return f"{self.root}/checkpoints/{layer}/{self.dataset}"

    def landing(self, name: str = "messages") -> str:
        return f"{self.root}/landing/{name}/{self.dataset}"


def new_run(spark: SparkSession, job: str, dataset: str = "taxi_trips") -> Layout:
    """A fresh layout under the work root for one run of a job."""
    return Layout(root=f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}", dataset=dataset)
