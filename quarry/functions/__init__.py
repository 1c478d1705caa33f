"""Column-expression helpers and the few vectorised scalar functions Spark SQL lacks."""
