"""Column expressions and small DataFrame helpers; all but ``partial_sums`` run in the JVM."""
