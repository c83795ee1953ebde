"""Where jobs write, and the small file-system operations they need.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``
(every executor can reach it, so a written table survives a lost executor).
The folder is read from the session. Plain file
operations go through the Hadoop ``FileSystem`` of the session, so any URI the
cluster can read (hdfs://, s3a://, file:/) works the same way.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (conf or context).

    A session that names none gets a folder inside its warehouse, which every
    executor can reach as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, so a lost executor costs no rerun of its plan."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def workspace(spark: SparkSession, source_dir: str) -> str:
    """Stable folder for the tables derived from one input folder.

    Rebuilding from the same inputs replaces the same tables; different inputs
    never share a folder.
    """
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/riskloom-{tag}"


def fresh_dir(spark: SparkSession, source_dir: str, name: str) -> str:
    """A folder no earlier run has used, for jobs that must start empty."""
    return f"{workspace(spark, source_dir)}/{name}/run-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is absent)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create (or replace) a small text file, such as a commit marker."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file that readers see complete or not at all."""
    folder, _, name = path.rpartition("/")
    hidden = f"{folder}/_{name}"
    write_text(spark, hidden, text)
    fs, jpath = _fs(spark, path)
    if not fs.rename(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hidden), jpath):
        raise OSError(f"could not publish {path}")


def file_size(spark: SparkSession, path: str) -> int:
    fs, jpath = _fs(spark, path)
    return int(fs.getFileStatus(jpath).getLen())


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
