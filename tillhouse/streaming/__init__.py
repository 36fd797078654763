"""Streaming jobs. Each matches its batch equivalent regardless of batch boundaries or restarts."""
