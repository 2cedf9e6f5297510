"""Writers for the run's text outputs."""
