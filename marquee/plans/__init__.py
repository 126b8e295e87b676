"""Models, pipelines, reports and one entry point per job."""
