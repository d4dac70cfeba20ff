"""Readers and decoders for the inputs of a hierarchy: the edit log, typed
edit lines, raw queue records and published lineage changelogs."""
