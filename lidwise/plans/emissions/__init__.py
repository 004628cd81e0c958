"""The seasonal emission report, an end-to-end pipeline of the other jobs from raw readings."""
