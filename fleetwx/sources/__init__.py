"""Inputs and outputs: declared-schema reads, landed JSON, HTTP fetches and the table store."""
