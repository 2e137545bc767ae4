"""Named jobs over a folder of tables, and the load jobs that write the stored table."""
