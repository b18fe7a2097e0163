"""The mart's transformations, each a DataFrame -> DataFrame function."""
