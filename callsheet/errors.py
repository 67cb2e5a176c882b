"""Exceptions for invalid requests and failed data quality checks."""


class Refused(ValueError):
    """The request is invalid. Nothing was written."""


class CheckFailed(RuntimeError):
    """The data failed a check that downstream steps depend on."""
