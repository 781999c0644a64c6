"""End-to-end pipelines from delivered files or raw sales to published marts, and their settings."""
