"""Column expressions and the CSV tokenizer used by the jobs."""
