"""A write-ahead journal stored next to a table, used to complete or roll back interrupted writes.

Spark commits output files one at a time. If the application crashes mid-commit, a plain Parquet directory is left
with a partial write. Each write therefore records its intent first::

    _<table>.journal/open/<attempt>/intent.json   an in-progress attempt, alongside any staged rows
    _<table>.journal/done/<change>                a committed change ID and the days it wrote
    _<table>.journal/<key>                        metadata, such as the last append and rewrite sequence numbers
"""

import json
import time
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from typing import Any, Literal

from tillmere.functions.dates import Day
from tillmere.sources.folders import Location, ManagedFolder

INTENT_FILE = "intent.json"
COMPLETION_MARKER_FILE = "settled"


@dataclass(frozen=True)
class WriteIntent:
    """The operation planned by a write attempt. ``days`` is None if it covers the whole table."""

    kind: Literal["append", "rewrite"]
    change: str | None = None
    days: Collection[Day] | None = None


@dataclass(frozen=True)
class WriteAttempt:
    """A single attempt to write to a table."""

    folder: Location

    @property
    def file_prefix(self) -> str:
        """The file name prefix of this attempt's data files."""
        return f"part-{self.folder.name}"

    @property
    def staged_path(self) -> str:
        """The path where rows are staged before they are published."""
        return (self.folder / "rows").path

    def declare(self, intent: WriteIntent) -> None:
        """Persist the write intent. Must be called before modifying the table."""
        entry = {
            "kind": intent.kind,
            "change": intent.change,
            "days": _encode_days(intent.days),
        }
        (self.folder / INTENT_FILE).write_text(json.dumps(entry))

    def intent(self) -> WriteIntent | None:
        """Return the recorded intent, or None if the attempt ended before recording one."""
        entry = _read_journal_entry(self.folder / INTENT_FILE)
        return entry and WriteIntent(
            entry["kind"], entry["change"], _decode_days(entry["days"])
        )

    def settle(self) -> None:
        """Mark a previous run's attempt as resolved. Its files are retained for inspection."""
        (self.folder / COMPLETION_MARKER_FILE).write_text("")


class Journal:
    """The write-ahead journal and metadata of one table."""

    def __init__(self, table: Location):
        self._root = table.beside("journal")
        self._open, self._done = self._root / "open", self._root / "done"

    @contextmanager
    def attempt(self) -> Iterator[WriteAttempt]:
        """Start a write attempt. It is cleaned up if the block succeeds, and otherwise left for the next run to recover."""
        attempt_dir = ManagedFolder(self._open / uuid.uuid4().hex[:16])
        yield WriteAttempt(attempt_dir.location)
        attempt_dir.remove(first=INTENT_FILE)

    def interrupted(self) -> list[WriteAttempt]:
        """Return the attempts that never completed."""
        return [WriteAttempt(attempt_dir) for attempt_dir in self._open.children()]

    def unsettled(self) -> list[WriteAttempt]:
        """Return the interrupted attempts that no later run has resolved."""
        return [
            attempt
            for attempt in self.interrupted()
            if not (attempt.folder / COMPLETION_MARKER_FILE).exists()
        ]

    def note(self, key: str, value: str | int) -> None:
        """Store a table metadata value under ``key``."""
        (self._root / key).write_text(json.dumps({"value": value}))

    def noted(self, key: str) -> str | int | None:
        """Return the metadata value for ``key``, or None if it isn't set."""
        return (_read_journal_entry(self._root / key) or {}).get("value")

    def next_serial(self, key: str) -> int:
        """Store and return the next sequence number for ``key``. Using the clock keeps it monotonic after a partial write."""
        sequence_number = max((self.noted(key) or 0) + 1, time.time_ns() // 1000)
        self.note(key, sequence_number)
        return sequence_number

    def record(self, change_id: str | None, days: Collection[Day]) -> None:
        """Record a change as committed, if it has an ID."""
        if change_id:
            (self._done / change_id).write_text(
                json.dumps({"days": _encode_days(days)})
            )

    def days_of(self, change_id: str | None) -> set[Day] | None:
        """Return the days written by a change, or None if it hasn't been committed."""
        entry = _read_journal_entry(self._done / change_id) if change_id else None
        return entry and _decode_days(entry["days"])


def _read_journal_entry(location: Location) -> dict[str, Any] | None:
    """Read a journal entry, returning None if it is missing or partially written."""
    try:
        return json.loads(location.read_text() or "")
    except json.JSONDecodeError:
        return None


def _encode_days(days: Collection[Day] | None) -> list[str | None] | None:
    return None if days is None else [day and day.isoformat() for day in days]


def _decode_days(iso_dates: list[str | None] | None) -> set[Day] | None:
    return (
        None
        if iso_dates is None
        else {iso_date and date.fromisoformat(iso_date) for iso_date in iso_dates}
    )
