"""Named queries over a folder of tables, whole jobs, and the SQL statement of each query."""
