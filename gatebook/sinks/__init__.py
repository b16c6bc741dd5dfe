"""Output tables written and maintained by jobs."""
