"""Table-level operators.  Each is a ``DataFrame -> DataFrame`` function."""
