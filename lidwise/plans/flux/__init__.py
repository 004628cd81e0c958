"""Per-closure gas fluxes and reports by plot, treatment, site and season."""
