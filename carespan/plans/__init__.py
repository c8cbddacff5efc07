"""Resource and audit jobs, each a DataFrame plan over the source tables."""
