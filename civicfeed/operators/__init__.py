"""DataFrame -> DataFrame operators for loading, de-duplication and audit."""
