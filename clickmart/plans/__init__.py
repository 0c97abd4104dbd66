"""Ready-to-run reports and jobs: each takes a session and the folder (or
catalog database) holding the shop tables and returns a DataFrame."""
