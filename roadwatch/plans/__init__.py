"""Jobs: operators composed over the tables of a data folder."""
