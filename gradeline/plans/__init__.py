"""End-to-end jobs and named reports, each a function of (spark, data folder)."""
