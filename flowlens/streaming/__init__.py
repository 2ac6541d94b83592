"""Structured Streaming jobs: flow state over packet streams, detections, ingest and dashboards."""
