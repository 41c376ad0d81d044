"""Jobs that load the warehouse and write analysis results. Each job is safe to rerun."""
