"""Column expressions using Spark's built-in functions. They work with ANSI mode on or off."""
