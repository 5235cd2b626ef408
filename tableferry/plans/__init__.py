"""Load planning: source partitioning and job execution order."""
