"""Small-matrix operations on summary statistics aggregated by Spark. Matrix sizes depend only on the column count."""
