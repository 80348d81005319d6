"""A commit log that tracks which batches have been written to a stored table."""

import bisect
import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from auditloom.functions.ranges import consecutive_ranges
from auditloom.sources import files


@dataclass(frozen=True)
class Progress:
    """The commit state of a table."""

    done: frozenset[int] = frozenset()  # committed batch IDs
    staged: frozenset[int] = frozenset()  # staged, and possibly partially published
    last_id: int = 0  # highest ID assigned, for tables that number their rows or parts
    # Checksums of the latest batches, and ingested files that are still present in the source.
    checksums: Mapping[int, int] = field(default_factory=dict)
    files: frozenset[str] = frozenset()


class Journal:
    """An append-only log of numbered :class:`Progress` entries. The latest is the current state."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def __len__(self) -> int:
        """Count entries by binary search, since a directory listing gets slower with each cycle."""
        bound = 1
        while not self._is_missing(bound):
            bound *= 2
        return bisect.bisect_left(
            range(1, bound), True, lo=bound // 2, key=self._is_missing
        )

    def is_empty(self) -> bool:
        """Return whether the journal has no entries."""
        return self._is_missing(1)

    def read(self) -> Progress:
        """Return the latest entry, or an empty :class:`Progress` if there is none."""
        return next(self.newest_first(), Progress())

    def newest_first(self) -> Iterator[Progress]:
        """Lazily read entries from newest to oldest."""
        for version in range(len(self), 0, -1):
            entry = json.loads(files.read_text(self._spark, self._note(version)))
            yield Progress(
                _expand_ranges(entry["done"]),
                _expand_ranges(entry["staged"]),
                entry["last_id"],
                dict(entry.get("checksums", ())),
                frozenset(entry.get("files", ())),
            )

    def write(self, progress: Progress) -> None:
        """Append an entry to the journal."""
        entry = {
            "done": consecutive_ranges(progress.done),
            "staged": consecutive_ranges(progress.staged),
            "last_id": progress.last_id,
            "checksums": sorted(progress.checksums.items()),
            "files": sorted(progress.files),
        }
        files.create_text(self._spark, self._note(len(self) + 1), json.dumps(entry))

    def _note(self, version: int) -> str:
        return files.join(self._folder, f"{version:010d}.json")

    def _is_missing(self, version: int) -> bool:
        return not files.exists(self._spark, self._note(version))


def _expand_ranges(ranges: list[list[int]]) -> frozenset[int]:
    return frozenset(
        number for start, end in ranges for number in range(start, end + 1)
    )
