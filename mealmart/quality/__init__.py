"""Integrity checks for declared constraints, and reconciliation audits."""
