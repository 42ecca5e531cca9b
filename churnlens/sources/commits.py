"""Tables that change in one step.

The rows lie in Parquet folders that are written once. A small numbered
commit file, written last, names the folders that make up the table. Readers
use the last complete commit, so a writer that stops at any point leaves the
table as it was. Creating a commit file fails if it exists; of two writers
that start from one state, the second gets an error instead of undoing what
the first did.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from churnlens.session import remove_own_path


@dataclass(frozen=True)
class Commit:
    """The folders that make up a table as of a commit; number 0 is the state before any."""

    number: int = 0
    folders: tuple[str, ...] = ()


@dataclass
class CommitLog:
    """The commits of the table under ``root``."""

    spark: SparkSession
    root: str
    _own: set[str] = field(default_factory=set)

    def _file(self, name: str = ""):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path("/".join([self.root.rstrip("/"), "_commits", *([name] if name else [])]))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _numbers(self) -> list[int]:
        fs, path = self._file()
        names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
        return sorted((int(n) for n in names if n.isdigit()), reverse=True)

    def last(self) -> Commit:
        """The last complete commit."""
        for number in self._numbers():
            fs, path = self._file(f"{number:012d}")
            stream = fs.open(path)
            try:
                text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            if text.endswith("\n"):  # else its writer stopped, or is still at it
                return Commit(number, tuple(json.loads(text)))
        return Commit()

    def new_folder(self) -> str:
        """A folder name for a new part of the table, below its root, so that the table can be moved as a whole."""
        name = f"rows-{uuid.uuid4().hex}"
        self._own.add(name)
        return name

    def path(self, folder: str) -> str:
        return f"{self.root.rstrip('/')}/{folder}"

    def add(self, before: Commit, folders: tuple[str, ...]) -> Commit:
        """Make ``folders`` the whole table, if nobody else changed it since ``before``."""
        taken = self._numbers()
        number = max([before.number, *taken]) + 1
        if self.last().number != before.number:
            raise RuntimeError(f"{self.root} was changed by another writer")
        fs, path = self._file(f"{number:012d}")
        stream = fs.create(path, False)
        stream.write(bytearray((json.dumps(folders) + "\n").encode()))
        stream.close()
        return Commit(number, folders)

    def forget(self, folders: tuple[str, ...]) -> None:
        """Delete those of the replaced ``folders`` that this object wrote itself."""
        for name in self._own.intersection(folders):
            remove_own_path(self.spark, self.path(name))
            self._own.remove(name)


def replace_table(df: DataFrame, root: str) -> DataFrame:
    """Make ``df`` the whole content of the table at ``root`` in one step, and return the table as read back.

    Readers see either the old rows or the new ones. The old folder stays for
    those who are still reading it.
    """
    log = CommitLog(df.sparkSession, root)
    before, folder = log.last(), log.new_folder()
    df.write.parquet(log.path(folder))
    log.add(before, (folder,))
    return df.sparkSession.read.schema(df.schema).parquet(log.path(folder))


def current_path(spark: SparkSession, root: str) -> str:
    """Where the rows of the table at ``root`` lie: in its committed folder, or in ``root`` itself if it has no commits."""
    folders = CommitLog(spark, root).last().folders
    return f"{root.rstrip('/')}/{folders[0]}" if folders else root
