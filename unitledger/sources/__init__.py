"""Read input tables and write the tables and files maintained by the jobs."""
