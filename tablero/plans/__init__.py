"""Plans: cleaning plans, the automatic dashboard and end-to-end jobs."""
