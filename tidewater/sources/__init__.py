"""Readers and writers: files, catalog tables, JDBC, wide-column cells, workbooks."""
