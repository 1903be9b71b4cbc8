"""Entry points that read tables, run operators and commit the results. All are safe to rerun."""
