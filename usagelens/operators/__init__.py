"""Operators over the usage table: lazy DataFrame -> DataFrame functions."""
