"""Segment advice: hotspot requests, prompts, batched model calls and reply splitting."""
