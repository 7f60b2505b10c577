"""The jobs: report, export, remote statuses, requests, summaries, quality checks."""
