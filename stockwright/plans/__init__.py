"""The end-to-end purchase plan pipeline and the jobs that publish its output."""
