"""Readers and writers: tables, bus records, snapshots, the lake and CSV archives."""
