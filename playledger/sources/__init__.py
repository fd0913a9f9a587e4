"""Scans of landed responses and files: each turns a landed table into rows."""
