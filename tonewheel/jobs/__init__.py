"""End-to-end jobs that take DataFrames and write their results to an output directory."""
