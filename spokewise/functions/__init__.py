"""Column expressions: parsing, calendar, geometry and quantiles."""
