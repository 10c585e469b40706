"""Questions about a migration that are answered straight from its exports.

Every report is a function of a session and the input folder, and writes no output of its own.
"""
