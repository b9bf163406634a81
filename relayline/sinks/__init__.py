"""Writers: timestamped text snapshots, catalog tables, JDBC tables and the
count log. Each writer also exists as a sink object for multi-sink loads."""

__all__ = [
]
