"""Joins, ordering operations and graph algorithms that stay parallel under data skew."""
