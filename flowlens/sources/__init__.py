"""Readers and writers: tables, packets, frames, flow CSV exports and stored records."""
