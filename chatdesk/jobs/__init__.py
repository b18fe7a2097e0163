"""Runnable jobs: each reads the input tables under a data folder and returns
a DataFrame.  Day windows default to every day the inputs hold."""
