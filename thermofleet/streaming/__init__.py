"""Streaming jobs that update tables incrementally as reports arrive.

Each job takes a streaming DataFrame and an output directory and returns an unstarted writer.
Reports can arrive weeks late and must not be dropped, so no job uses a watermark. State that grows
with fleet size may live in Spark's state store; state that grows over time is merged into a stored
table by week.
"""
