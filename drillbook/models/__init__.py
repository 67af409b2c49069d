"""User and question models. State that grows with the users or the catalogue is stored in DataFrames, not vectors."""
