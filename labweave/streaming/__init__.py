"""Streaming jobs: the keyed curated load fed by landed responses as a stream."""
