"""A write-ahead journal, stored as marker files next to a table, for recovering from interrupted writes."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from urllib.parse import quote

from casechatter.storage.folders import Folder

BatchId = str | int


@dataclass(frozen=True)
class StagedWrite:
    """A journal entry with a write's staging subfolder and batch ID, both optional."""

    stage: str | None = None
    batch_id: BatchId | None = None


class Journal:
    def __init__(self, folder: Folder):
        self.folder = folder
        self._pending = folder / "pending"

    @contextmanager
    def writing(self, write: StagedWrite) -> Iterator[None]:
        """Record ``write`` as pending. The entry is cleared only if the block completes successfully."""
        self._pending.write_bytes(json.dumps(asdict(write)).encode())
        yield
        if write.batch_id is not None:
            self._marker(write.batch_id).write_bytes(b"")
        self._pending.write_bytes(b"")

    def interrupted(self) -> StagedWrite | None:
        """Return the latest write if it did not complete, otherwise ``None``."""
        pending_json = self._pending.read_text() if self._pending.exists() else ""
        return StagedWrite(**json.loads(pending_json)) if pending_json else None

    def has_applied(self, batch_id: BatchId) -> bool:
        return self._marker(batch_id).exists()

    def _marker(self, batch_id: BatchId) -> Folder:
        return self.folder / f"applied/batch-{quote(str(batch_id), safe='')}"
