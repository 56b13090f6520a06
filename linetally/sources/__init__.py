"""Input and output: schemas, directories, catalog tables and scratch space."""
