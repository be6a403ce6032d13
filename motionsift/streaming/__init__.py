"""Structured Streaming: real-time scoring, monitoring and their durable output tables."""
