"""Column expressions over text, paths, Markdown, JSON and vectors."""
