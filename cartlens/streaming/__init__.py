"""Structured Streaming jobs over arriving receipt lines and till log files.

Every job keeps its progress and state in a checkpoint folder, so it can be
stopped and started again (for example with an ``availableNow`` trigger per
run) and resumes without losing or repeating input.
"""
