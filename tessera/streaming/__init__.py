"""Named, checkpointed Structured Streaming jobs over folders of log files."""
