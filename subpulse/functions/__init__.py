"""Column-level helpers and distribution tails."""
