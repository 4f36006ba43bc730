"""Exceptions for expected job failures."""


class JobError(Exception):
    """An expected job failure. The message gives the cause, so no stack trace is needed."""


class MissingInputError(JobError, FileNotFoundError):
    """A required input does not exist in storage."""


class DeliveryError(JobError):
    """An input failed validation. `verdict` identifies the type of failure."""

    verdict: str

    def __init__(self, input_name: str, reason: str) -> None:
        super().__init__(f"{input_name}: {reason}")
        self.input_name = input_name


class MissingColumnError(DeliveryError):
    """The header of a file lacks a required column."""

    verdict = "missing_column"


class MalformedRecordError(DeliveryError):
    """A file has unbalanced quotes, or a record whose fields do not match the header."""

    verdict = "broken_record"


class DuplicateCustomerError(DeliveryError):
    """A customer ID is not unique, which would duplicate that customer's orders."""

    verdict = "repeated_customer"


class MetricsGateError(JobError):
    """The metrics of a batch run do not indicate success."""
