"""Shared-storage helpers: scratch folders, atomic publication and small marker files.

All paths go through the Hadoop FileSystem of the session, so the same code works on a
local disk, HDFS or an object store connector.  Scratch folders live under the session's
checkpoint directory (``spark.checkpoint.dir``), which on a cluster is a shared folder, or
else under the session's warehouse folder.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    jpath = _jvm_path(spark, path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and scratch data.

    Reads the session's checkpoint directory.  When none is configured, a folder in the
    warehouse, which all executors share too, is installed as one.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(sc.getConf().get("spark.checkpoint.dir", f"{warehouse}/_scratch"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root (not yet created)."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def make_dir(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    if not fs.mkdirs(jpath):
        raise IOError(f"could not create {path}")


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, jsrc = _fs(spark, src)
    if not fs.rename(jsrc, _jvm_path(spark, dst)):
        raise IOError(f"could not rename {src} to {dst}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically: a temporary sibling is renamed into place."""
    fs, jpath = _fs(spark, path)
    tmp = _jvm_path(spark, f"{path}.tmp-{uuid.uuid4().hex[:8]}")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, jpath):
        fs.delete(tmp, False)
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def publish(spark: SparkSession, write, final_path: str, overwrite: bool = False,
            staging: str | None = None) -> str:
    """Run ``write(tmp_path)`` and move the finished output to `final_path` in one rename.

    The unfinished output lies beside `final_path`, or in the folder `staging`: name one
    outside the folder that readers open as a whole.

    A reader therefore sees either no output or a complete one, never a half-written
    folder.  An existing `final_path` is an error unless `overwrite` is set; then the old
    output is not deleted but kept beside the new one as ``<final_path>.replaced-<id>``.
    """
    if exists(spark, final_path) and not overwrite:
        raise FileExistsError(f"{final_path} already exists")
    tag = uuid.uuid4().hex[:8]
    tmp = f"{final_path.rstrip('/')}.inprogress-{tag}"
    if staging:
        tmp = f"{staging.rstrip('/')}/{tag}"
    write(tmp)
    if exists(spark, final_path):
        rename(spark, final_path, f"{final_path.rstrip('/')}.replaced-{tag}")
    rename(spark, tmp, final_path)
    return final_path


class CommittedTable:
    """A table whose every change is one atomic commit, made by one writer at a time.

    A commit writes its data to a folder of its own and then creates a small file in
    ``_commits`` that says where the current rows are.  The file's name holds the number
    of the commit, the source of the batch and the batch's number within that source, so
    applying the same batch again is a no-op and batches of different sources never meet.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def commits(self) -> list[list[str]]:
        """[number, source, batch] of each commit, in order."""
        names = list_names(self.spark, f"{self.root}/_commits")
        return [n.split(".") for n in names if n.count(".") == 2]

    def has(self, batch: int, source: str = "batches") -> bool:
        return [source, str(batch)] in [c[1:] for c in self.commits()]

    def _current(self) -> str | None:
        commits = self.commits()
        return read_text(self.spark, f"{self.root}/_commits/{'.'.join(commits[-1])}").strip() if commits else None

    def _commit(self, batch: int, source: str, write, describe) -> bool:
        """Write a folder of data and commit what `describe` makes of it, unless it was done."""
        commits = self.commits()
        if self.has(batch, source):
            return False
        number = int(commits[-1][0]) + 1 if commits else 0
        data = publish(self.spark, write, f"{self.root}/v{number:012d}-{uuid.uuid4().hex[:8]}")
        write_text(self.spark, f"{self.root}/_commits/{number:012d}.{source}.{batch}", describe(data))
        return True


class VersionedTable(CommittedTable):
    """A small table that every commit replaces as a whole."""

    def read(self):
        path = self._current()
        return None if path is None else self.spark.read.parquet(path)

    def commit(self, batch: int, df, source: str = "batches") -> bool:
        """Replace the rows by `df`; False if this batch was committed before."""
        return self._commit(batch, source, df.write.parquet, str)


# So many pieces of a block that merge equally many commits are merged into one.
MERGED_PIECES = 4


class BlockTable(CommittedTable):
    """A keyed table stored in blocks, where each commit writes only to the blocks it touches.

    A commit replaces these blocks, or adds a piece to each of them.  Then a key may have a
    row in several pieces, and readers choose the current one.  With a new piece the newest old ones
    are merged, as :meth:`due` says, so a row is rewritten a few times only, however many commits follow.
    """

    def manifest(self) -> dict:
        """For each block its pieces, oldest first: the folder, and how many commits it merges."""
        return {int(k): v for k, v in json.loads(self._current() or "{}").items()}

    def due(self, blocks) -> dict:
        """The pieces of each of `blocks` that its next piece replaces."""
        found = {}
        for block, pieces in self.manifest().items():
            if block in blocks:
                size, left = 1, len(pieces)
                while left >= MERGED_PIECES - 1 and all(n == size for _, n in pieces[left - MERGED_PIECES + 1 : left]):
                    left, size = left - MERGED_PIECES + 1, size * MERGED_PIECES
                found[block] = pieces[left:]
        return found

    def read(self, schema=None, blocks=None):
        """Current rows (of `blocks` only, if given); None when nothing matches."""
        manifest = self.manifest()
        return self.read_pieces([piece for b, pieces in manifest.items() if blocks is None or b in blocks for piece in pieces], schema)

    def read_pieces(self, pieces: list, schema=None):
        """The rows of `pieces`; None if there are none."""
        paths = [path for path, _ in pieces]
        if not paths:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*paths)

    def commit(self, batch: int, df, block_col: str, source: str = "batches", merged: dict | None = None) -> bool:
        """Replace the blocks present in `df` (column `block_col`), or only their pieces in `merged`."""
        def describe(data: str) -> str:
            manifest, prefix = self.manifest(), f"{block_col}="
            for name in list_names(self.spark, data):
                if name.startswith(prefix):
                    block = int(name[len(prefix):])
                    old = manifest.get(block, [])
                    replaced = old if merged is None else merged.get(block, [])
                    size = 1 if merged is None else 1 + sum(n for _, n in replaced)
                    manifest[block] = [*old[: len(old) - len(replaced)], [f"{data}/{name}", size]]
            return json.dumps({str(k): v for k, v in sorted(manifest.items())})

        return self._commit(batch, source, df.write.partitionBy(block_col).parquet, describe)
