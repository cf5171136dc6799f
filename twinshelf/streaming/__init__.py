"""Structured Streaming jobs that keep warehouse tables up to date. Each job resumes from its checkpoint."""
