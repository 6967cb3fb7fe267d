"""dealerflow: Spark jobs for a used-vehicle listing marketplace.

Raw listing files (bronze) are cleaned into one typed table (silver), and
curated analyses (gold) are computed from it with DataFrame operators.  Stored
API responses and a live JSON-lines feed are parsed, deduplicated and kept
current with Structured Streaming.
"""

__version__ = "0.1.0"
