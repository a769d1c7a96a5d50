"""Operators over text corpora: duplicates, fingerprints, quality, secrets, mixing and packing."""
