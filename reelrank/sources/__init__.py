"""Readers and writers: stored tables, raw text exports, ZIP archives, triplets."""
