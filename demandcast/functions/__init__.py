"""Reusable column expressions: text splitting and trimming, calendar math, integer arithmetic."""
