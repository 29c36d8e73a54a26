"""Declared schemas, readers and writers for the CRM tables."""
