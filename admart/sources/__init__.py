"""Schemas, the lake and the warehouse mirror."""
