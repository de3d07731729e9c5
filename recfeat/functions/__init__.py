"""Column expressions: pure functions from columns to a column, evaluated inside the JVM."""
