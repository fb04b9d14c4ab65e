"""Column expressions built on native Spark SQL that behave the same with ANSI mode on or off."""
