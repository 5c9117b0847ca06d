"""DataFrame operators: each takes and returns a DataFrame and triggers no job."""
