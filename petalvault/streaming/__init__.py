"""Structured Streaming jobs that checkpoint their progress and tolerate batch replays."""
