"""Structured Streaming plumbing: triggers, output modes, checkpoints, running
queries to completion, and the stateful operators built on them."""
