"""End-to-end jobs: each reads the retail tables under a root folder and returns a DataFrame."""
