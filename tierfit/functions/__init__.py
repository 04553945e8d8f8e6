"""Column functions composed from Spark built-ins so that they run inside the JVM."""
