"""Column expressions. They use Spark built-ins only, so rows never leave the JVM."""
