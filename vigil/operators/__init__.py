"""DataFrame operators of the cohort and feature pipeline."""
