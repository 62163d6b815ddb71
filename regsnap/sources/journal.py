"""Write-ahead journal used to recover interrupted table writes."""

import json
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from regsnap.sources.files import HadoopFileSystem


@dataclass(frozen=True)
class TableState:
    """Table metadata tracked separately from the data files.

    Attributes:
        schema: The schema as JSON; None until the first write is committed.
        batches: The number of committed appends.
        receipts: The sequence number and batch ID of each writer's last write.
        kept: Retained previous versions, with the times they were replaced.
        reloading: Partitions being reloaded from another table, with their previous fingerprints.
        publication: The pending commit, describing how to publish fully staged data to the table.
    """

    schema: dict[str, Any] | None = None
    batches: int = 0
    receipts: dict[str, list[int]] = field(default_factory=dict)
    kept: dict[str, str] = field(default_factory=dict)
    reloading: dict[str, str | None] = field(default_factory=dict)
    publication: dict[str, Any] | None = None


class Journal:
    """A log of sequentially numbered JSON files. The latest holds the current table state."""

    def __init__(self, files: HadoopFileSystem, journal_dir: str) -> None:
        self._files = files
        self._folder = journal_dir
        self._number = 0
        self._state = TableState()

    def state(self) -> TableState:
        """Return the latest state, found by exponential search in O(log n) existence checks."""
        version, stride = self._number, 1
        while stride:
            if self._files.exists(self._entry(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version != self._number:
            self._state = TableState(
                **json.loads(self._files.read_text(self._entry(version)))
            )
            self._number = version
        return self._state

    def is_empty(self) -> bool:
        """Return whether the journal has no entries, meaning no write has ever started."""
        self.state()
        return self._number == 0

    def record(self, **changes: Any) -> None:
        """Append the last-read state with ``changes`` applied; fail on a concurrent write."""
        new_state = replace(self._state, **changes)
        self._files.create_text(
            self._entry(self._number + 1), json.dumps(asdict(new_state))
        )
        self._number, self._state = self._number + 1, new_state

    def _entry(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"
