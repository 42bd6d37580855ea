"""Replace an output folder atomically, so readers never see partial results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from roadflow.sources import storage

_PREFIX = "generation-"
_COMPLETE = "_COMPLETE"


class GenerationStore:
    """Versioned folders under one path, where the latest committed generation is current.

    Writes always go to a new folder, so a failed job does not affect readers. Assumes a single
    writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)
        self._made: list[str] = []

    def current(self) -> str | None:
        """Return the latest committed generation's folder, or None if there is none."""
        newest_first = map(self._folder, sorted(self._numbers(), reverse=True))
        return next(filter(self._is_complete, newest_first), None)

    def note(self) -> str | None:
        """Return the description stored in the current generation's completion marker."""
        current = self.current()
        return current and storage.read_marker(
            self.spark, storage.join(current, _COMPLETE)
        )

    def superseded_folders(self) -> list[str]:
        """List folders older than the current one, committed or not, for retention cleanup."""
        folders = [self._folder(n) for n in sorted(self._numbers())]
        current = self.current()
        return folders[: folders.index(current)] if current else []

    @contextmanager
    def next(self, note: str = "") -> Iterator[str]:
        """Yield a new generation's folder and commit it if the block exits without an error."""
        folder = self._folder(max(self._numbers(), default=0) + 1)
        yield folder
        storage.write_marker(self.spark, storage.join(folder, _COMPLETE), note)
        self._made.append(folder)

    def remove_own_superseded(self) -> None:
        """Delete all but the latest of the generations committed by this instance."""
        while len(self._made) > 1:
            storage.remove_owned_dir(self.spark, self._made.pop(0))

    def _numbers(self) -> list[int]:
        names = storage.list_names(self.spark, self.path)
        return [
            int(name.removeprefix(_PREFIX))
            for name in names
            if name.startswith(_PREFIX)
        ]

    def _folder(self, generation: int) -> str:
        return storage.join(self.path, f"{_PREFIX}{generation}")

    def _is_complete(self, folder: str) -> bool:
        return storage.exists(self.spark, storage.join(folder, _COMPLETE))
