"""Dataset-agnostic DataFrame transformations, parameterized by column name."""
