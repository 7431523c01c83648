"""Jobs: each takes a session and the folder (or store) of the input tables and
returns the DataFrame of one result, built lazily from the operators."""
