"""Readers and writers: remote files, the landing directory, encrypted stores and topics."""
