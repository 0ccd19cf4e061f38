"""The jobs' logical plans, as functions from DataFrames to DataFrames."""
