"""DataFrame -> DataFrame operators. Column names are arguments, so the same
operator serves every table."""
