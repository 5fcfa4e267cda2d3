"""Readers and writers. Writers never overwrite data: writing to an existing path raises an error."""
