"""Readers for stored tables, individual exports (by file extension), and mixed-format drop folders."""
