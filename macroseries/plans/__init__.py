"""Data products composed from sources and operators: cleaning, the gold
facts, the analytical questions, audits of bronze and of the fetch log, and
the refresh pipeline."""
