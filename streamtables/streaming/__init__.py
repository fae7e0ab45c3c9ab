"""Streaming delivery (sinks, triggers, checkpoints) and exact batch replays."""
