"""Session settings and shared-storage helpers.

Jobs that must cut lineage or stage intermediate tables put them under the
session's checkpoint folder (``spark.checkpoint.dir``), which on a cluster is a
shared file system every executor can reach. File system calls go through
Hadoop's ``FileSystem`` so they work the same on HDFS, object stores and local
disks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are planned for: adaptive execution re-plans joins and
# partition counts at runtime and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "tracekit", conf: dict | None = None):
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, taken from the context or ``spark.checkpoint.dir``.

    A cluster must name one: its machines do not share local folders.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        # On one machine, a folder beside the session's tables will do.
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_tracekit_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder for staged tables and job outputs."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tracekit-work/{name}-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as programs on the machines see it if it lies on a mounted disk, else None."""
    fs, jpath = _fs(spark, path)
    return fs.makeQualified(jpath).toUri().getPath() if fs.getUri().getScheme() == "file" else None


def rename_path(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst`` (atomic on HDFS and local disks)."""
    fs, jsrc = _fs(spark, src)
    _, jdst = _fs(spark, dst)
    if not fs.rename(jsrc, jdst):
        raise RuntimeError(f"could not rename {src} to {dst}")


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Names directly under ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the data files under ``path`` (recursively), skipping hidden ones."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    found = []
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        p = it.next().getPath()
        if not p.getName().startswith(("_", ".")):
            found.append(p.toString())
    return sorted(found)
