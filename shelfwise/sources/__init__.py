"""Readers of the catalogue tables and decoders of stored responses."""
