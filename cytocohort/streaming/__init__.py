"""Streaming tables that are updated incrementally from sample sheets and readings.

Labs can send sheets months late, so there are no watermarks and late data is never dropped. Each
table's final contents are independent of arrival order, batch boundaries and restarts.
"""
