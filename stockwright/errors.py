"""Input validation errors that fail a job before it writes any output."""

from __future__ import annotations

from collections.abc import Sequence


class InputError(ValueError):
    """The input is not valid for planning."""


class MissingExtractsError(InputError):
    """One or more mandatory extracts are missing."""

    def __init__(self, folder: str, kinds: Sequence[str]) -> None:
        super().__init__(
            f"mandatory extracts not found in {folder}: {', '.join(kinds)}"
        )
        self.kinds = tuple(kinds)


class MissingColumnsError(InputError):
    """An extract is missing required columns."""

    def __init__(self, kind: str, columns: Sequence[str]) -> None:
        super().__init__(
            f"the {kind} extract lacks required columns: {', '.join(columns)}"
        )
        self.columns = tuple(columns)
