"""Exceptions raised for invalid job input."""


class InputError(ValueError):
    """A job's input data or arguments are invalid."""


class SchemaError(InputError):
    """A declared column is missing from a table or has the wrong type."""


class NoRowsError(InputError):
    """The training or test set is empty."""


class ModelError(InputError):
    """A model is missing, empty or too large to send to the executors."""
