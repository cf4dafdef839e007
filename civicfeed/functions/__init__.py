"""Column-level functions (Column -> Column), all native Spark expressions."""
