"""Column expressions: concept text, prompts and reply parsing."""
