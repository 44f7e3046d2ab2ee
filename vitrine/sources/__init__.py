"""Declared schemas and readers for raw shop data and clickstream exports."""
