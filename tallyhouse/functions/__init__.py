"""Column expressions for parsing dirty text. They use only built-in Spark functions, so they run entirely in the JVM."""
