"""The three outputs of a run: the load file, the audit table and the run log."""
