"""Readers and writers for panels, labelled tables and job results."""
