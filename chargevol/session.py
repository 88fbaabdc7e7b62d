"""Session helpers: the shared working folder and file-system access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Staging data and reliable checkpoints go there, never to a folder local
    to one machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder path under the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    This cuts the lineage (a lost executor costs a re-read of the staged
    table, not a recomputation from the sources), fixes values that are not
    deterministic across recomputations, and gives the optimizer the staged
    table's real size.
    """
    path = new_work_dir(df.sparkSession, f"staged-{label}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def staged(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """A staged table for the time of a ``with`` block; its folder is deleted at the end."""
    path = new_work_dir(df.sparkSession, f"staged-{label}")
    try:
        df.write.parquet(path)
        yield df.sparkSession.read.parquet(path)
    finally:
        HadoopFiles(df.sparkSession).remove_own(path)


class HadoopFiles:
    """File operations through Hadoop's FileSystem, for any cluster file system."""

    def __init__(self, spark: SparkSession):
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._gateway = sc._gateway
        self._conf = sc._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def list_names(self, folder: str) -> list[str]:
        fs = self._fs(folder)
        return [s.getPath().getName() for s in fs.listStatus(self._path(folder))]

    def move_replacing(self, src: str, dst: str) -> None:
        """Rename ``src`` to ``dst``, replacing an existing ``dst`` in one step."""
        dst_path = self._path(dst)
        fc = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst_path.toUri(), self._conf)
        rename = self._jvm.org.apache.hadoop.fs.Options.Rename
        options = self._gateway.new_array(rename, 1)
        options[0] = rename.OVERWRITE
        fc.rename(self._path(src), dst_path, options)

    def join(self, parts: list[str], target: str) -> None:
        """Make one file of ``parts``, in order, replacing ``target``; the parts may be used up.

        File systems that can link files together (HDFS) do so without reading them.  For others the
        bytes are copied one after the other through a small buffer.
        """
        first = parts[0]
        fs = self._fs(first)
        if len(parts) > 1 and fs.hasPathCapability(self._path(first), "fs.capability.paths.concat"):
            rest = self._gateway.new_array(self._jvm.org.apache.hadoop.fs.Path, len(parts) - 1)
            for i, part in enumerate(parts[1:]):
                rest[i] = self._path(part)
            fs.concat(self._path(first), rest)
        elif len(parts) > 1:
            joined = f"{first}.joined"
            out = fs.create(self._path(joined), True)
            try:
                for part in parts:
                    source = fs.open(self._path(part))
                    try:
                        self._jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, out, self._conf, False)
                    finally:
                        source.close()
            finally:
                out.close()
            first = joined
        self.move_replacing(first, target)

    def make_dirs(self, folder: str) -> None:
        self._fs(folder).mkdirs(self._path(folder))

    def create_empty(self, path: str) -> None:
        self._fs(path).create(self._path(path), True).close()

    def remove_own(self, path: str) -> None:
        """Delete a folder this process created in the same run (staging only)."""
        self._fs(path).delete(self._path(path), True)
