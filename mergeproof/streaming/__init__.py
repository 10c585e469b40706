"""Streaming jobs for the cutover, when export and log files are still arriving.

Each job streams files from an input directory (the *inbox*) and checkpoints to the run's directory.
It can be stopped and restarted at any time with exactly-once results: Spark replays an unfinished
micro-batch with the same batch ID, and every output is stored by batch ID.
"""
