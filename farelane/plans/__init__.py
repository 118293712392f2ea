"""Multi-job pipelines: the nightly build, write-audit-publish, and the end-to-end run."""
