"""End-to-end plans: the ingest job, the dashboard reports and per-folder jobs."""
