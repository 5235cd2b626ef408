"""Load jobs that modify a target table."""
