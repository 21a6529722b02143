"""DataFrame operators: reshaping, de-duplication and loading steps shared by the jobs."""
