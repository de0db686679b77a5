"""Column expressions. Everything here is built from Spark functions and runs in the JVM."""
