"""DataFrame operators: normalize, wire formats, table, documents, analytics."""
