"""Data quality checks on sensors, loggers and closures, run before fluxes are used."""
