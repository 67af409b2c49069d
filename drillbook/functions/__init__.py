"""Column expressions. All use built-in Spark functions and behave the same with ANSI mode on or off."""
