"""Readers for article CSV folders, post archives, the message log and the item store."""
