"""Column expressions that use only built-in Spark functions and so run entirely in the JVM."""
