"""Structured Streaming jobs that update results incrementally as files arrive.

No job uses a watermark, so a bill counts toward its event month however late it arrives. All jobs resume from
their checkpoints after a restart, and reprocessing a micro-batch is idempotent.
"""
