"""Readers and writers for comment collections, raw exports, result tables and models."""
