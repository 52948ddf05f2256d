"""A folder of versioned tables with all-or-nothing replacement.

Each write of a table goes to a fresh version folder
``<root>/<table>/<version>``.  Spark's file committer writes ``_SUCCESS``
only when the whole job has committed, so a version counts once that
marker exists; readers take the newest committed version.  A write that
stops midway leaves an uncommitted folder that readers ignore, and the
table stays as it was.  Nothing is deleted: earlier versions remain for
audit or rollback until an operator removes them.

Output folders default to the session's checkpoint directory, the shared
location a cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_MARKER = "_SUCCESS"


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint directory (set from ``spark.checkpoint.dir``).

    Falls back to the SQL warehouse directory when no checkpoint directory
    is configured. On a cluster, both have to be shared locations.
    """
    ckpt = spark.sparkContext.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def _job_root(spark: SparkSession, job: str, *key) -> str:
    """A folder for ``job`` in the location that ``spark.checkpoint.dir`` names, which all sessions share."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir") or shared_root(spark)
    name = hashlib.sha256(" ".join(map(str, key)).encode()).hexdigest()[:16]
    return f"{root.rstrip('/')}/saaslens/{job}/{name}"


def input_files(spark: SparkSession, path: str) -> DataFrame:
    """``(path, length, modificationTime)`` of every file below ``path``, listed by Spark's own file index."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.select("path", "length", "modificationTime")


def job_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder of ``job`` for the input as it is now in ``data_dir``.

    A later session finds what an earlier one stored. A changed, added or
    removed input file gives another folder.
    """
    stamp = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return _job_root(spark, job, *input_files(spark, data_dir).agg(F.count("*"), F.sum(stamp)).first())


def fixed_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder of ``job`` for ``data_dir``, whatever files that holds."""
    return _job_root(spark, job, data_dir.rstrip("/"))


def continued_folder(spark: SparkSession, job: str, source: str) -> str:
    """The folder where ``job`` has got to with the files of ``source``.

    As long as files are only added, the folder stays the same, so the job
    goes on from there. Once a file that it knows has changed or is gone,
    the job starts afresh in a new folder.
    """
    root = _job_root(spark, job, source.rstrip("/"))
    runs, now = TableStore(spark, root), input_files(spark, source)
    last = runs.current_version("runs")
    known = TableStore(spark, f"{root}/{last}").read("files") if last else None
    if known is None or not known.exceptAll(now).isEmpty():
        last = new_version()
        known = None
        runs.write(spark.range(0), "runs", version=last)
    if known is None or not now.exceptAll(known).isEmpty():
        TableStore(spark, f"{root}/{last}").write(now, "files")
    return f"{root}/{last}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet under :func:`shared_root` and read back, for work that rescans it.

    A lost executor never forces the plan to be recomputed.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/saaslens/lineage/{new_version()}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def new_version() -> str:
    """Sortable, unique version name: nanosecond clock then a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def _committed_versions(spark: SparkSession, table_path: str) -> list[str]:
    fs, _ = _fs(spark, table_path)
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{table_path}/*/{COMMIT_MARKER}")
    found = fs.globStatus(pattern)
    if found is None:
        return []
    return sorted(str(s.getPath().getParent().getName()) for s in found)


def publish_file(spark: SparkSession, staged: str, target: str) -> None:
    """Move the file ``staged`` to ``target``, taking the place of the file that is there, in one step."""
    jvm = spark.sparkContext._jvm
    source, path = jvm.org.apache.hadoop.fs.Path(staged), jvm.org.apache.hadoop.fs.Path(target)
    fs, _ = _fs(spark, target)
    fs.mkdirs(path.getParent())
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(source), fs.makeQualified(path), options)


class TableStore:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current_version(self, name: str) -> str | None:
        versions = _committed_versions(self.spark, self.path(name))
        return versions[-1] if versions else None

    def version_path(self, name: str, version: str) -> str:
        return f"{self.path(name)}/{version}"

    def committed_paths(self, prefix: str) -> list[str]:
        """Newest committed version of every table under ``<root>/<prefix>/``."""
        fs, _ = _fs(self.spark, self.root)
        jvm = self.spark.sparkContext._jvm
        found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{self.root}/{prefix}/*/*/{COMMIT_MARKER}"))
        newest: dict[str, str] = {}
        for status in found or []:
            version = status.getPath().getParent()
            table = str(version.getParent().toString())
            name = str(version.getName())
            if table not in newest or name > newest[table].rsplit("/", 1)[1]:
                newest[table] = str(version.toString())
        return sorted(newest.values())

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def write(self, df: DataFrame, name: str, partition_by=None, fmt: str = "parquet", version: str | None = None, **options) -> str:
        """Write ``df`` as a new version of ``name``; returns the version path."""
        target = self.version_path(name, version or new_version())
        writer = df.write.mode("errorifexists").format(fmt).options(**options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(target)
        return target

    def read(self, name: str, schema=None, fmt: str = "parquet", **options) -> DataFrame | None:
        version = self.current_version(name)
        if version is None:
            return None
        reader = self.spark.read.format(fmt).options(**options)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.version_path(name, version))
