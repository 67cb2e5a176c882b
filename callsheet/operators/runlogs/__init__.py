"""Grade assistant and brief runs from their logs.

A run covers one question and all activity up to its answer. It is keyed by (file_name, run_no).
"""
