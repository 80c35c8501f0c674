"""Readers and writers: dump files, the keyed paper table, pair files, reports and exports."""
