"""Streaming jobs that incrementally update result tables.

Gas settlement accepts revisions and corrections weeks late, so these jobs use no watermarks and
never drop late data. Each maintains state that does not depend on arrival order.
"""
