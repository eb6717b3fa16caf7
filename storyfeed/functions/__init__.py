"""Column functions: JSON payloads, phrase tagging, dates and typed cells."""
