"""Readers and writers. Paths may use any Hadoop file-system scheme."""
