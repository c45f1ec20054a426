"""Folders and commit markers on any file system accessible to the Spark session.

On object storage, single-file writes are atomic, but folder writes and moves are not. Data is
therefore committed only once it is referenced by a *marker*, a small file written last.

The library deletes only files created by the current process. Files left by earlier runs are
superseded by markers and reported so that their owner can clean them up.
"""

import json
from posixpath import join
from uuid import uuid4

from pyspark.sql import SparkSession

COMMITS_DIR = "_commits"

_MARKER_FILE = "marker.json"
_made_by_this_run: set[str] = set()


class Folder:
    """A folder on a Hadoop-compatible file system. Entry names are relative to its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path) or "."
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def _entry(self, name: str):
        return self._handle.suffix(f"/{name}")

    def has(self, name: str) -> bool:
        """Return whether the named entry exists."""
        return self._files.exists(self._entry(name))

    def names(self, prefix: str) -> list[str]:
        """List sorted basenames of entries matching ``prefix``; empty if the folder is missing."""
        statuses = self._files.globStatus(self._entry(f"{prefix}*"))
        return sorted(status.getPath().getName() for status in statuses or [])

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return (
            self._files.getContentSummary(self._handle).getLength()
            if self.has("")
            else 0
        )

    def make_temporary(self, label: str) -> str:
        """Create a temporary subfolder that is deleted when the Spark application ends."""
        name = f"{label}-{uuid4().hex}"
        self._files.mkdirs(self._entry(name))
        self._files.deleteOnExit(self._entry(name))
        return join(self.path, name)

    def new_name(self, label: str) -> str:
        """Generate a unique entry name and register it as created by this run."""
        name = f"{label}.{uuid4().hex}"
        _made_by_this_run.add(join(self.path, name))
        return name

    def move(self, name: str, target: str) -> None:
        """Move an entry to a ``target`` that does not exist yet. Not atomic on object storage."""
        self._files.mkdirs(self._entry(target).getParent())
        if not self._files.rename(self._entry(name), self._entry(target)):
            raise OSError(f"could not move {name} to {target} in {self.path}")
        if join(self.path, name.split("/")[0]) in _made_by_this_run:
            _made_by_this_run.add(join(self.path, target))

    def discard(self, name: str) -> bool:
        """Delete an entry if this run created it, and return whether it was deleted."""
        if join(self.path, name) not in _made_by_this_run:
            return False
        self._files.delete(self._entry(name), True)
        _made_by_this_run.discard(join(self.path, name))
        return True

    def marker(self, name: str) -> dict | None:
        """Return a marker's content, or None if it does not exist."""
        marker_path = join(COMMITS_DIR, name, _MARKER_FILE)
        if not self.has(marker_path):
            return None
        stream = self._files.open(self._entry(marker_path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def set_marker(self, name: str, content: dict) -> bool:
        """Create a marker if absent, and return whether the stored marker matches ``content``.

        The file is staged and moved in its own folder, since a file rename may overwrite another.
        """
        staging_dir = self.new_name("_draft")
        target = join(COMMITS_DIR, name)
        payload = json.dumps(content)
        try:
            self.write_text(join(staging_dir, _MARKER_FILE), payload)
            self._files.mkdirs(self._entry(COMMITS_DIR))
            if not self.has(target):
                self._files.rename(self._entry(staging_dir), self._entry(target))
            elif not self.has(join(target, _MARKER_FILE)):
                self.move(join(staging_dir, _MARKER_FILE), join(target, _MARKER_FILE))
        finally:
            self.discard(staging_dir)
            # If the target was created concurrently, the rename nests the staging folder inside it.
            self._files.delete(self._entry(join(target, staging_dir)), True)
        stored_content = self.marker(name)
        if stored_content is None:
            raise OSError(f"could not set the marker {name} in {self.path}")
        if stored_content != json.loads(payload):
            return False
        _made_by_this_run.add(join(self.path, target))
        return True

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file that does not exist yet."""
        stream = self._files.create(self._entry(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class CommitLog:
    """A log of numbered markers that stores a small state shared by a folder's writers.

    If renames are atomic, only one writer can commit a given number. Object storage lacks that
    guarantee, so a folder on it must have only one writer at a time.
    """

    def __init__(self, folder: Folder):
        self._folder = folder

    def numbers(self) -> list[int]:
        """Return the existing marker numbers in ascending order."""
        return [int(name) for name in self._folder.names(join(COMMITS_DIR, "0"))]

    def latest(self) -> tuple[int, dict]:
        """Return the latest commit number and its state."""
        while True:
            numbers = self.numbers()
            commits = (
                (number, self._folder.marker(self.name(number)))
                for number in numbers[::-1]
            )
            number, state = next(
                (commit for commit in commits if commit[1] is not None), (0, {})
            )
            # The last marker may be incomplete, or have been superseded since it was listed.
            if number == max(numbers, default=0) or numbers == self.numbers():
                return number, state

    def advance(self, number: int, state: dict) -> bool:
        """Commit ``state`` as ``number + 1``; return False if another writer committed first."""
        if self.latest()[0] != number or not self._folder.set_marker(
            self.name(number + 1), state
        ):
            return False
        self._folder.discard(join(COMMITS_DIR, self.name(number - 2)))
        return True

    @staticmethod
    def name(number: int) -> str:
        """Return the marker name for ``number``, zero-padded so names sort in numeric order."""
        return f"{number:012d}"
