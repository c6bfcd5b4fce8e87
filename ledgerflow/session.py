"""Session settings and the shared work folder used for checkpoints and staged tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC times, adaptive execution with skew handling.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "ledgerflow",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> None:
    """Apply the runtime settings that the jobs depend on to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    A cluster names it in ``spark.checkpoint.dir``; that setting always wins. Only when it
    is unset (a local run or a test) is a fresh private folder created and registered.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="ledgerflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work root for one run of one job."""
    root = work_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1) if path.startswith("file:") else path, exist_ok=True)
    return path


_SHIPPED: set = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on executors (their Python workers unpickle our functions).

    The package is zipped once into the work folder and added with ``addPyFile``, exactly what
    ``--py-files`` does for a cluster submission. Idempotent per Spark context.
    """
    import zipfile

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = tempfile.mkdtemp(prefix="ledgerflow-lib-")
    zpath = os.path.join(out, "ledgerflow.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zpath)
    _SHIPPED.add(key)


def stage_table(df, name: str):
    """Write an intermediate result as a Parquet table in the shared work folder and read it
    back. It is computed once, later steps read it column-pruned, its lineage (and the plan
    every later step carries) is cut, and a lost executor never forces a recomputation of
    what came before."""
    return store_table(df, f"{new_work_dir(df.sparkSession, name)}/t")


def store_table(df, path: str):
    """Write ``df`` to ``path``, in place of what is there, and read it back. Ids are most of what is stored, and
    zstd makes them much smaller than Parquet's default does."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class sized_shuffles:
    """Within the block, use about one shuffle partition per ``rows_per_partition`` input rows
    (never more than the session's own setting, which is restored afterwards).

    Iterative jobs (graph rounds) and stateful streams run many small shuffles whose cost is per
    partition; sizing them by the data keeps a small input from paying for a cluster-wide
    partition count while a large one still gets the full setting. A stream's state keeps the
    partition count of its first checkpoint; streams keep at least the cluster's parallelism
    (``at_least``) so per-key state work runs on every core.
    """

    def __init__(self, spark: SparkSession, rows: int, rows_per_partition: int = 200_000, at_least: int = 1):
        self.spark = spark
        self.rows = rows
        self.per = rows_per_partition
        self.at_least = at_least

    def __enter__(self) -> int:
        self.saved = self.spark.conf.get("spark.sql.shuffle.partitions")
        n = max(self.at_least, 1, -(-int(self.rows) // self.per))
        n = min(int(self.saved), n)
        self.spark.conf.set("spark.sql.shuffle.partitions", str(n))
        return n

    def __exit__(self, *exc) -> None:
        self.spark.conf.set("spark.sql.shuffle.partitions", self.saved)
