"""Row-by-row, brute-force Python reference implementations used to verify the Spark jobs."""
