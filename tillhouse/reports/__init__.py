"""Read-only reports on the feeds: file and row audits, and summaries for analysts."""
