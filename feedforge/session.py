"""Session settings the library relies on, and the shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from feedforge.functions.json import REQUIRED_CONF

# Settings a production session should carry. AQE coalesces small shuffle partitions
# and splits skewed join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# Spark reads Parquet in batches of 4,096 rows by default, and holds a batch as a whole. With
# bodies of up to some MB each, one batch would take more memory than a task has.
READING_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "32"}

# For writing bodies. Parquet looks at a file's size only after 100 rows, and after as many as 10,000
# if the first ones were short. Long bodies then end up in one page and one row group of some
# hundred MB, which the writer and every reader hold as a whole, and which no two tasks can share.
BODY_FILES = {
    "parquet.block.size": str(32 << 20),
    "parquet.block.size.row.check.min": "8",
    "parquet.block.size.row.check.max": "8",
    "parquet.page.size.row.check.min": "8",
    "parquet.page.size.row.check.max": "8",
}

# Spark sizes tasks by compressed bytes. Bodies take about eight times that as text, and sorts hold
# them several times over, as text and decoded. With Spark's defaults of 128 and 64 MB, a single
# task's sorts would need some GB, so tasks get less to read and to take from a shuffle.
# A shuffle can't be dealt to more tasks than it has partitions, so it starts with many, which Spark
# joins up to the advised size. With a few hundred, tasks would grow with the data.
TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
}

# The JVM never compiles a method of more than 8,000 bytes. Typing a record takes more than that if
# Spark generates one method for a whole stage, which would then be interpreted for every record.
CODE_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings that reading, decoding and the size of tasks depend on to an existing session."""
    for key, value in (REQUIRED_CONF | READING_CONF | TASK_CONF | CODE_CONF).items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "feedforge", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the library's settings, for scripts and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = {"spark.ui.enabled": "false", "spark.driver.memory": "8g", **RECOMMENDED_CONF, **REQUIRED_CONF, **conf}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return prepare(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that cut lineage or keep streaming state write below it. The folder is the
    session's setting; it must be set on a cluster, since a machine-local folder would
    not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the checkpoint folder for one run of one job."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def stored(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """Write a frame below the shared checkpoint folder and read it back.

    Later steps then start from files that survive lost executors, and costly work before
    them runs once.
    """
    path = scratch_path(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make ``feedforge`` importable in executor Python workers (once per session).

    Only the fetch sources run Python on executors. The package is zipped next to the
    session's checkpoint folder when one is set, else in a driver-side temporary folder,
    and Spark distributes it with ``addPyFile``.
    """
    import shutil
    import tempfile

    import feedforge

    if spark.conf.get("feedforge.shipped", "false") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(feedforge.__file__))
    base = tempfile.mkdtemp(prefix="feedforge-pkg-")
    archive = shutil.make_archive(os.path.join(base, "feedforge"), "zip", os.path.dirname(package_dir), "feedforge")
    spark.sparkContext.addPyFile(archive)
    spark.conf.set("feedforge.shipped", "true")
