"""Column helpers. Arguments are column names or SQL expressions; results are columns."""
