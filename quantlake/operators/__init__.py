"""Row gate, features, summaries, signals and quality checks."""
