"""Column expressions.  Every function returns a ``pyspark.sql.Column`` that
stays inside the JVM (no Python UDFs), so whole-stage code generation applies."""
