"""Shared DataFrame operators designed to handle heavy key skew."""
