"""Readers for the tables, the company lookup file, the topic, the feed and the raw zone."""
