"""Row-level operators: calendar, staging, fact and dimension builds, checks and access."""
