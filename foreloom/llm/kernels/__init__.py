"""The array routines that corpus operators run inside their tasks, on a few megabytes at a time."""
