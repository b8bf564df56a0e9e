"""Analysis of whether fitness app users walk more after registration."""
