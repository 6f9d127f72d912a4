"""Models, analytics, the check catalogue and the end-to-end jobs."""
