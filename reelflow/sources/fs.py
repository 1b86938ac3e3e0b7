"""Path operations through Hadoop's FileSystem API, so they work on any store Spark reads
(local disk, HDFS, object stores) and see the same paths as the executors."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopFs:
    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        return bool(self._fs(p).exists(self._path(p)))

    def is_dir(self, p: str) -> bool:
        return self.exists(p) and bool(self._fs(p).getFileStatus(self._path(p)).isDirectory())

    def list_dirs(self, p: str) -> list[str]:
        """Names of the sub-folders of ``p``; empty when ``p`` does not exist."""
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs(p).listStatus(self._path(p)) if s.isDirectory()]

    def mkdirs(self, p: str) -> None:
        self._fs(p).mkdirs(self._path(p))

    def rename(self, src: str, dst: str) -> None:
        if not self._fs(src).rename(self._path(src), self._path(dst)):
            raise OSError(f"could not move {src} to {dst}")

    def write_text(self, p: str, text: str) -> None:
        out = self._fs(p).create(self._path(p), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, p: str) -> str:
        stream = self._fs(p).open(self._path(p))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def delete_own(self, p: str) -> None:
        """Delete a path this process created in the current run (e.g. a marker file)."""
        self._fs(p).delete(self._path(p), True)


def join(*parts: str) -> str:
    return "/".join([parts[0].rstrip("/")] + [x.strip("/") for x in parts[1:]])


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def shared_work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for ``name`` under the session's checkpoint folder.

    The checkpoint folder is the shared location a cluster names for intermediate
    data (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``); every call
    gets a fresh sub-folder, so concurrent or repeated runs never collide.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("no checkpoint folder is set: set spark.checkpoint.dir to a shared path")
    path = join(root, "reelflow", unique_name(name))
    HadoopFs(spark).mkdirs(path)
    return path
