"""Readers and writers: text lines, stopword files, JSON Lines reviews, stored count/score lines, reports, stage folders, count stores."""
