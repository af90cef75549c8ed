"""Maintenance jobs that repair, rewrite and summarise loaded tables."""
