"""Column functions: value printing, template rendering, prompts, tokens and cost."""
