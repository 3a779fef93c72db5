"""Exceptions raised on invalid input, so that jobs fail instead of producing incorrect output."""

from collections.abc import Iterable


class InputError(ValueError):
    """The input data or arguments are invalid, so retrying the job unchanged will not help."""


class MissingInputError(InputError, FileNotFoundError):
    """A required input file or table does not exist."""


class MissingColumnsError(InputError):
    """An input is missing required columns."""

    def __init__(self, source: str, missing: Iterable[str]):
        self.missing = sorted(missing)
        super().__init__(
            f"Required columns are absent from {source}: {', '.join(self.missing)}"
        )


class UnreadablePagesError(InputError):
    """Feed pages could not be read in strict mode."""


class RejectedDateError(InputError):
    """A date used for the mortgage rate lookup could not be parsed in strict mode."""


class IncompleteMonthError(InputError):
    """A write was interrupted while committing month partitions. Rerun it to repair them."""
