"""Structured Streaming versions of the analyses, kept current as records arrive.

Each job reads files as they land in a folder, keeps its progress (and any
aggregate state) in a checkpoint folder, and writes its result to a sink folder.
Restarting a job from its checkpoint neither loses nor repeats input.
"""
