"""Reusable DataFrame operators: cleaning, dedupe, fills, profiles and analytics."""
