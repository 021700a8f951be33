"""Lazy DataFrame operators for basket analytics."""
