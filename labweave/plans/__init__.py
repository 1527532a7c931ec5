"""The lab reports and jobs, each a function of DataFrames (and one of a table folder)."""
