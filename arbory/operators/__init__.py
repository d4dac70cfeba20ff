"""Relational operators over edge logs, child sets and lineages."""
