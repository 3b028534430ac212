"""Small helpers that decode or encode the bytes of one file inside a task."""


class BadFileError(ValueError):
    """A file is missing or damaged. Trying again won't help, so jobs turn this into an error row.

    The message never holds a path or a value from the file.
    """
