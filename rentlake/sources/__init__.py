"""Readers and writers: raw tables, the bronze store, stored layers and the serving table."""
