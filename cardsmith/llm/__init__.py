"""Operators that turn a corpus of texts and web pages into training data:
licence scan, repeated-passage removal, main-text extraction, toxicity scores,
sequence packing, chat rendering, quality rules, near-duplicate groups, web
archives, benchmark decontamination, tokenizer alignment, trees of conversation
openings and secret scans.

The functions that run inside Spark tasks travel with the tasks, so executors
need not have this package installed.
"""

from cardsmith.config import ship_by_value

ship_by_value(__name__)
