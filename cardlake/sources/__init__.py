"""Readers and writers: stored feed tables, dated text files, workbooks and JDBC."""
