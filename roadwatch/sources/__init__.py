"""Readers and writers: tables, the detection store, the message log and sinks."""
