"""Job result type and status values."""

from dataclasses import dataclass

DONE = "done"
SKIPPED = "skipped"


@dataclass(frozen=True)
class JobResult:
    """The outcome of a job run.

    ``status`` is ``skipped`` if the source was empty and the target was left unchanged, otherwise ``done``.
    ``rows_read`` is set only by jobs that can determine it without an extra pass over their source.
    """

    status: str
    rows_read: int | None = None
