"""Structured Streaming jobs over topic-shaped record streams.

Every job takes a streaming DataFrame of topic records (from
:func:`blotter.sources.topic.read_topic` or
:func:`blotter.sources.topic.stream_landed_topic`), the static lookup, an
output folder and a checkpoint folder.  Progress and state live in the
checkpoint, so a stopped job restarted with the same folders continues where
it stopped.  Sinks write each micro-batch under its batch id, so a replayed
batch overwrites its own output instead of adding to it.
"""
