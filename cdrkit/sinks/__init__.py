"""Writers: delimited text, JDBC, bounded files and idempotent micro-batch outputs."""
