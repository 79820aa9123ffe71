"""End-to-end jobs: each ``run_*`` takes a session and a folder of landed tables."""
