"""Text preprocessing for LLM training: filtering, deduplication, decontamination, mixing and formatting."""
