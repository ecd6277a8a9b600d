"""Readers and writers: the landing area, the event table and the shared work folder."""
