"""The named jobs, each a function of (spark, folder)."""
