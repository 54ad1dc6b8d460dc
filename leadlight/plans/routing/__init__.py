"""Routing of scored leads to agents and marketing."""
