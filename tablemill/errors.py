"""Exceptions for invalid requests or input data, as opposed to cluster failures."""


class InvalidColumnsError(ValueError):
    """The selected columns are not valid for the job."""


class NoUsableRowsError(ValueError):
    """No rows remain after skipping unreadable files and dropping incomplete rows.

    ``rows_used`` is the number of complete rows. It can be nonzero if a split held them all out.
    """

    def __init__(self, message: str, rows_used: int = 0):
        super().__init__(message)
        self.rows_used = rows_used


class UnsupportedFormatError(ValueError):
    """The file extension does not match a supported input or output format."""
