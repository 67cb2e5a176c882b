"""Generic column expressions and DataFrame helpers, independent of account and scoring logic."""
