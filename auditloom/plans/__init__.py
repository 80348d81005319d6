"""Plan cache triage: identify the audited server's poorly performing plans and their callers."""
